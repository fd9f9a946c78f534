"""Order of cells: by row and column index, or by value within each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsely.functions.entries import stored_entries
from sparsely.operators.product import matmul, sum_cells
from sparsely.operators.skew import DEFAULT_TASK_PRODUCTS


def order_cells(cells: DataFrame) -> DataFrame:
    """Cells sorted by ``i`` then ``j`` ascending (negative indices first, 2 before 10).

    A global sort: Spark range-partitions on ``(i, j)``, so even a very long
    row is split across tasks, then sorts each range. Partition order is
    the sort order, which writers keep as part-file order.
    """
    return cells.orderBy(F.col("i").asc(), F.col("j").asc())


def summed_in_order(products: DataFrame) -> DataFrame:
    """Cell sums of a stored table of products, sorted by ``i`` then ``j``, with a single shuffle.

    Products are dealt to ranges of cells first, then summed and sorted where they are. The number of ranges grows
    with the products, so that a task's sums stay bounded.
    """
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, products.count() // DEFAULT_TASK_PRODUCTS)
    return sum_cells(products.repartitionByRange(tasks, "i", "j")).sortWithinPartitions("i", "j")


def first_cells(cells: DataFrame, count: int = 1000) -> DataFrame:
    """The first ``count`` cells in row-major order, with their 1-based position ``pos``.

    Each task keeps only its own first ``count`` cells (a top-k, not a full
    sort); numbering runs over those ``count`` rows alone.
    """
    top = cells.orderBy(F.col("i").asc(), F.col("j").asc()).limit(count)
    # the window covers at most `count` rows, already reduced by the limit
    w = Window.orderBy(F.col("i").asc(), F.col("j").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "i", "j", "v")


def highest_of_rows(cells: DataFrame, count: int = 10) -> DataFrame:
    """``i, rank, j, v``: the ``count`` highest cells of each row, equal values by smaller ``j``.

    NaN isn't ranked. Tasks cut their rows to ``count`` cells before any are shuffled, so a
    very long row is no burden.
    """
    best = Window.partitionBy("i").orderBy(F.col("v").desc(), F.col("j").asc())
    ranked = cells.where(~F.isnan("v")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("i", "rank", "j", "v")


def first_product_cells(m: DataFrame, n: DataFrame, count: int = 1000) -> DataFrame:
    """``first_cells`` of ``M x N`` without forming the whole product.

    Every row of M that meets a row of N has at least one cell, so the first ``count``
    such rows hold the first ``count`` cells, and only they are multiplied.
    """
    m, n = stored_entries(m), stored_entries(n)
    meeting = m.join(n.select(F.col("i").alias("j")).distinct(), "j", "left_semi")
    rows = meeting.select("i").distinct().orderBy("i").limit(count)
    return first_cells(matmul(m.join(F.broadcast(rows), "i", "left_semi"), n), count)

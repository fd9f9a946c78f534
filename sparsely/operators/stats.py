"""Sizing, profiling and checking products without forming their cells.

Everything here aggregates before it joins: per-index counts are pre-summed
map-side, so even a very hot index costs one row per task, and only
aggregates (one row per index, per row or per table) are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.functions.entries import stored_entries
from sparsely.operators.product import DEFAULT_BROADCAST_ENTRIES, fits_broadcast
from sparsely.operators.skew import fanout_by_index


def top_inner_indices(m: DataFrame, n: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` inner indices forming the most partial products.

    Columns ``rank, k, m_entries, n_entries, products, share``; ties go to the
    smaller ``k``; ``share`` is the index's part of all products (0.0 if none).
    The top-k is taken per task and merged, never a full sort; the total is
    one global sum, fetched as a single number.
    """
    fan = fanout_by_index(m, n)
    total = fan.agg(F.sum("products")).collect()[0][0] or 0
    top = fan.orderBy(F.col("products").desc(), F.col("k").asc()).limit(count)
    share = (F.col("products") / F.lit(float(total))) if total else F.lit(0.0)
    # numbering runs over at most `count` rows, already reduced by the limit
    from pyspark.sql import Window

    w = Window.orderBy(F.col("products").desc(), F.col("k").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "k", "m_entries", "n_entries", "products",
        share.cast("double").alias("share"),
    )


def product_size(m: DataFrame, n: DataFrame) -> DataFrame:
    """One row: entries per side, shared inner indices, total and largest per-index products.

    ``hot_k`` is the index with the most products, the smallest on ties.
    """
    fan = fanout_by_index(m, n)
    return fan.agg(
        F.coalesce(F.sum("m_entries"), F.lit(0)).cast("bigint").alias("m_entries"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
        F.count(F.when((F.col("m_entries") > 0) & (F.col("n_entries") > 0), F.lit(1))).cast("bigint")
        .alias("inner_indices"),
        F.coalesce(F.sum("products"), F.lit(0)).cast("bigint").alias("products"),
        F.max("products").cast("bigint").alias("max_products"),
        # smallest k among those with the largest product count
        F.min_by("k", F.struct((-F.col("products")).alias("p"), F.col("k"))).alias("hot_k"),
    )


def estimate_result_cells(m: DataFrame, n: DataFrame, lg_k: int = 18,
                          broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> DataFrame:
    """Approximate distinct result cells of ``M x N`` and the exact number of products.

    Partial products are formed as in a product but never shuffled: each task
    folds the 64-bit hashes of its cells into a HyperLogLog sketch with
    ``2**lg_k`` registers (relative standard error about ``1.04 / 2**(lg_k/2)``,
    0.2% at the default) and only the sketches are merged. The same pass
    counts the joined pairs, which is the exact number of products.
    """
    from sparsely.operators import skew

    m = stored_entries(m)
    n = stored_entries(n)
    if fits_broadcast(n, broadcast_entries):
        left = m.select("i", F.col("j").alias("k"))
        right = F.broadcast(n.select(F.col("i").alias("k"), "j"))
        keys = ["k"]
    else:
        hot = skew.hot_inner_indices(m, n)
        if hot:
            left, right = skew.salt_sides(m, n, hot)
            keys = ["k", "salt"]
        else:
            left = m.select("i", F.col("j").alias("k"))
            right = n.select(F.col("i").alias("k"), "j")
            keys = ["k"]
    # every joined row is one partial product, so the same pass counts them exactly
    return left.join(right, keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("i", "j"), lg_k)).cast("double").alias("cells_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
    )


def matrix_profile(df: DataFrame, name: str) -> DataFrame:
    """One row describing an entry table: rows, absent rows, cells, repeats, zeros, non-finite, ranges."""
    absent = F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull()
    entry = ~absent
    nonfinite_v = F.col("v").isin(float("inf"), float("-inf")) | F.isnan("v")
    prof = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(absent, F.lit(1))).alias("null_rows"),
        F.count_distinct(F.when(entry, F.struct("i", "j"))).alias("cells"),
        F.count(F.when(entry & (F.col("v") == 0.0), F.lit(1))).alias("zeros"),
        F.count(F.when(entry & nonfinite_v, F.lit(1))).alias("nonfinite"),
        F.count_distinct(F.when(entry, F.col("i"))).alias("distinct_rows"),
        F.count_distinct(F.when(entry, F.col("j"))).alias("distinct_cols"),
        F.min(F.when(entry, F.col("i"))).alias("min_i"),
        F.max(F.when(entry, F.col("i"))).alias("max_i"),
        F.min(F.when(entry, F.col("j"))).alias("min_j"),
        F.max(F.when(entry, F.col("j"))).alias("max_j"),
    )
    return prof.select(
        F.lit(name).alias("matrix"),
        F.col("rows").cast("bigint"),
        F.col("null_rows").cast("bigint"),
        (F.col("rows") - F.col("null_rows")).cast("bigint").alias("entries"),
        F.col("cells").cast("bigint"),
        (F.col("rows") - F.col("null_rows") - F.col("cells")).cast("bigint").alias("repeated"),
        F.col("zeros").cast("bigint"),
        F.col("nonfinite").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("distinct_cols").cast("bigint"),
        "min_i", "max_i", "min_j", "max_j",
    )


def row_totals(m: DataFrame, n: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> DataFrame:
    """Per result row ``i``: ``total = sum m.v * rowsum_N(m.j)`` and the entries used.

    Equal in exact arithmetic to the sum of row ``i`` of ``M x N``, computed
    from one row sum per row of N instead of the product's cells: a cheap
    checksum for stored results.
    """
    m = stored_entries(m)
    n = stored_entries(n)
    rowsums = n.groupBy(F.col("i").alias("k")).agg(F.sum("v").alias("rowsum"))
    side = F.broadcast(rowsums) if fits_broadcast(rowsums, broadcast_entries) else rowsums
    joined = m.join(side, m["j"] == side["k"])
    return joined.groupBy("i").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.sum(F.col("v") * F.col("rowsum")).alias("total"),
    )


def disagreeing_rows(m: DataFrame, n: DataFrame, stored: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows ``i, stored, expected`` of a stored product ``(i, j, v)`` that can't be that of ``M x N``.

    A row's expected total comes from the row sums of N, as in ``row_totals``. A row is
    listed if only one side has it, if just one total is finite, or if both are and differ
    by more than ``tolerance`` times the sum of its products' absolute values. A correct
    product gives no rows.
    """
    m, n = stored_entries(m), stored_entries(n)
    sums = n.groupBy(F.col("i").alias("k")).agg(F.sum("v").alias("s"), F.sum(F.abs("v")).alias("size"))
    demanded = m.join(sums, F.col("j") == F.col("k")).groupBy("i").agg(
        F.sum(F.col("v") * F.col("s")).alias("expected"), F.sum(F.abs("v") * F.col("size")).alias("size"))
    both = stored.groupBy("i").agg(F.sum("v").alias("stored")).join(demanded, "i", "full_outer")
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    a, b = F.col("stored"), F.col("expected")
    apart = finite(a) & finite(b) & (F.abs(a - b) > tolerance * F.col("size"))
    return both.where(a.isNull() | b.isNull() | (finite(a) != finite(b)) | apart).select("i", "stored", "expected")

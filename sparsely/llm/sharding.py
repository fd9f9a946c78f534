"""Shards in the order of a Hilbert curve through several metadata dimensions.

Each dimension is cut into 16 levels that hold about as many rows. The levels are the
coordinates of a cell, and a Hilbert curve visits all cells so that neighbours on the
curve are neighbours in every dimension. Rows sorted along the curve and cut into runs
give files with narrow ranges in all dimensions, which readers can skip.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import beside, fraction, small, staged

BITS = 4


def curve_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a cell on the Hilbert curve through a cube of 2**bits cells a side.

    From the coarsest bit on, the half of the cube that each coordinate picks mirrors
    or swaps the axes of what is left; the picks, in Gray code, are the index.
    """
    x = list(cell)
    for level in reversed(range(1, bits)):
        half = 1 << level
        for k in range(len(x)):
            if x[k] & half:
                x[0] ^= half - 1
            else:
                swap = (x[0] ^ x[k]) & (half - 1)
                x[0] ^= swap
                x[k] ^= swap
    index = gray = 0
    for level in reversed(range(bits)):
        for value in x:
            gray ^= value >> level & 1
            index = index << 1 | gray
    return index


def _levels(counts: DataFrame, column: str) -> DataFrame:
    """``column, level``: levels 0 to 15 of about as many rows each, in order of the values."""
    values = counts.groupBy(column).agg(F.sum("rows").alias("rows"))
    upto = F.sum("rows").over(Window.orderBy(F.col(column).asc_nulls_first()))
    middle = (upto - F.col("rows") / 2) / F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return values.select(column, F.least(F.floor(middle * (1 << BITS)), F.lit((1 << BITS) - 1)).cast("int").alias(f"{column}_level"))


def sharded(docs: DataFrame, dimensions: dict[str, F.Column], shards: int = 16) -> DataFrame:
    """``docs`` with curve, shard and slot.

    ``dimensions`` gives names and expressions of few distinct values, such as a source, a
    language or a rounded size; null is a value of its own. Shards are runs of the curve
    whose row counts differ by one at most; slot counts from 0 in each shard. Rows of one
    cell are in the order of a hash of doc_id, ties by doc_id. Columns already called
    curve, shard or slot are replaced.
    """
    docs = docs.drop("curve", "shard", "slot")
    named = {f"_{name}": value for name, value in dimensions.items()}
    rows = docs.withColumns(named)
    counts = staged(rows.groupBy(*named).agg(F.count("*").alias("rows")), "cells")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    for name in named:
        rows = beside(rows, staged(_levels(counts, name), "levels"), name)
    table = [curve_index(cell) for cell in product(range(1 << BITS), repeat=len(named))]
    cell = sum((F.col(f"{name}_level") * (1 << BITS * k) for k, name in enumerate(reversed(list(named)))), F.lit(0))
    rows = rows.withColumn("curve", F.element_at(F.lit(table), (cell + 1).cast("int")))
    # Cells are cut into slices by hash, so that rows of a large cell are numbered in many tasks.
    slices = max(16, total // 50_000)
    rows = rows.withColumn("_draw", fraction("doc_id", seed=8)).withColumn("_slice", F.floor(F.col("_draw") * slices))
    parts = rows.groupBy("curve", "_slice").agg(F.count("*").alias("rows"))
    parts = staged(parts, "slices")
    whole = parts.groupBy("curve").agg(F.sum("rows").alias("all"))
    whole = whole.select("curve", (F.sum("all").over(Window.orderBy("curve")) - F.col("all")).alias("_before"))
    within = F.sum("rows").over(Window.partitionBy("curve").orderBy("_slice")) - F.col("rows")
    starts = parts.join(whole, "curve").select("curve", "_slice", (F.col("_before") + within).alias("_start"))
    place = F.row_number().over(Window.partitionBy("curve", "_slice").orderBy("_draw", "doc_id")) - 1
    rows = rows.withColumn("_place", place).join(small(staged(starts, "starts")), ["curve", "_slice"])
    rank = F.col("_start") + F.col("_place")
    shard = F.floor(rank * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    slot = rank - F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long")
    return rows.withColumn("_rank", rank).withColumn("shard", shard).withColumn("slot", slot).select(*docs.columns, "curve", "shard", "slot")


def document_dimensions() -> dict[str, F.Column]:
    """Source, language and length (eight steps for each doubling) of documents."""
    length = F.round(8 * F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1))).cast("int")
    return {"source": F.col("source"), "lang": F.col("lang"), "length": length}


def write_shards(rows: DataFrame, path: str) -> None:
    """One folder for each shard, its rows in slot order; ``rows`` comes from ``sharded``."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

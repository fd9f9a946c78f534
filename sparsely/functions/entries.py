"""Turning arbitrary columns into entry-schema DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_entries(df: DataFrame, i: str | Column = "i", j: str | Column = "j", v: str | Column = "v") -> DataFrame:
    """Project any DataFrame onto the entry schema ``i bigint, j bigint, v double``.

    A row with a null index or value is an absent entry and is dropped, so
    every operator downstream sees only stored entries.
    """
    def col(c: str | Column) -> Column:
        return F.col(c) if isinstance(c, str) else c

    out = df.select(
        col(i).cast("bigint").alias("i"),
        col(j).cast("bigint").alias("j"),
        col(v).cast("double").alias("v"),
    )
    return out.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())


def stored_entries(df: DataFrame) -> DataFrame:
    """An entry table without its absent (null-holding) rows."""
    return as_entries(df, "i", "j", "v")


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread a freshly read table that scans as fewer partitions than the cluster has cores.

    A small file (or one Parquet row group) scans as one or two tasks, which
    would leave most cores idle for the per-row parsing that follows. Large
    inputs already scan as many tasks and pass through unchanged, so this
    never adds a shuffle at scale. Hashing all columns keeps the placement
    deterministic, so a retried task sees the same rows. Call it on a scan
    only: counting the partitions of a plan with a shuffle would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *df.columns)


def transpose(m: DataFrame) -> DataFrame:
    """The transpose: every entry ``(i, j, v)`` becomes ``(j, i, v)``."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("v"))

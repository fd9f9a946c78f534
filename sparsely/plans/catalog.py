"""Loading named tables from a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsely.functions.entries import spread


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A ``(path, line_no, line, ...)`` table, spread over the cores when it scans narrow.

    Parsing and checking lines is per-row work; a small table stored as one
    row group would otherwise be parsed by a single task.
    """
    return spread(table(spark, tables_dir, name))

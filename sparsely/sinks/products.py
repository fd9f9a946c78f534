"""Keeping partial products: the unsummed pairs of a product, as Parquet.

A products folder lets a stopped job resume by summing instead of
recomputing, and makes the product's inputs auditable. It is written once,
into a folder that must not exist, and never removed by the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsely.schema import ENTRY_SCHEMA
from sparsely.storage import refuse_existing


def save_products(products: DataFrame, path: str) -> None:
    """Write unsummed ``(i, j, v)`` products to a new Parquet folder."""
    refuse_existing(products.sparkSession, path)
    products.select("i", "j", "v").write.mode("errorifexists").parquet(path)


def load_products(spark: SparkSession, path: str) -> DataFrame:
    """Read a products folder with the entry schema given, not inferred."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)

"""Sinks: coordinate text folders and Parquet products folders."""

from sparsely.sinks.products import load_products, save_products
from sparsely.sinks.text import write_entries

__all__ = ["load_products", "save_products", "write_entries"]

"""File-to-file product jobs: coordinate text in, ordered coordinate text out.

``multiply_files`` is the command-line job. It

1. refuses an existing result or products folder, before any work;
2. scans each operand's text once, which validates every line and stores its
   entry, failing with the file and line of an invalid one before any result is written;
3. multiplies; with a products folder, the unsummed partial products are
   written there as Parquet, left in place, and summed from there;
4. writes the cells ordered by row, then column, as ``i<TAB>j<TAB>v`` lines
   into the new result folder, part files in order by name.

Either operand may be one file or a folder of files, and both may be the
same path: ``A x A`` is the true square, from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsely.operators.order import summed_in_order
from sparsely.operators.product import matmul_ordered, partial_products_of
from sparsely.sinks.products import load_products, save_products
from sparsely.sinks.text import write_entries
from sparsely.sources.entries import read_entries, stage_entries
from sparsely.storage import refuse_existing


def multiply_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    result_path: str,
    products_path: str | None = None,
    sep: str = ",",
    out_sep: str = "\t",
) -> None:
    """Multiply two coordinate files (or folders) and write the ordered result."""
    if products_path is not None and products_path.rstrip("/") == result_path.rstrip("/"):
        raise ValueError(f"result and products need different folders: {result_path}")
    refuse_existing(spark, result_path, products_path)
    m, m_lines = stage_entries(spark, left_path, sep)
    n, n_lines = (m, m_lines) if right_path == left_path else stage_entries(spark, right_path, sep)
    if products_path is not None:
        save_products(partial_products_of(m, n, n_entries=n_lines), products_path)
        write_entries(summed_in_order(load_products(spark, products_path)), result_path, out_sep)
    else:
        write_entries(matmul_ordered(m, n, m_entries=m_lines, n_entries=n_lines), result_path, out_sep)


def sum_products_to_folder(spark: SparkSession, products_path: str, result_path: str,
                           out_sep: str = "\t") -> None:
    """Resume a stopped job: sum a products folder by cell and write the ordered result.

    The products folder is only read.
    """
    refuse_existing(spark, result_path)
    write_entries(summed_in_order(load_products(spark, products_path)), result_path, out_sep)


def write_product(m: DataFrame, n: DataFrame, result_path: str, out_sep: str = "\t") -> None:
    """Multiply two entry tables and write the ordered result as coordinate text."""
    refuse_existing(m.sparkSession, result_path)
    write_entries(matmul_ordered(m, n), result_path, out_sep)


def read_result(spark: SparkSession, result_path: str, sep: str = "\t", validate: bool = False) -> DataFrame:
    """A result folder read back as ``(i, j, v)`` entries.

    A folder this library wrote needs no grammar check; pass ``validate`` for
    folders from elsewhere. Without it a malformed value still fails the cast.
    """
    return read_entries(spark, result_path, sep, validate=validate)

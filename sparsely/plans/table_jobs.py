"""Jobs over the stored tables of a matrix workspace.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame. The tables are:

``left_lines`` / ``right_lines``
    coordinate text of the left and right operands, one row per file line
    (``path, line_no, line``); every line is validated before use.
``left_entries`` / ``right_entries``
    typed operands ``(i, j, v)``; a row holding a null is an absent entry.
``staged_products``
    partial products left by a stopped run.

Jobs that write folders take a fresh folder under the session's shared
checkpoint folder and leave it in place, so the returned DataFrame (the
folder read back) stays valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsely.functions.entries import stored_entries
from sparsely.operators import order, product, stats
from sparsely.operators.skew import fanout_by_index
from sparsely.plans.catalog import line_table, table
from sparsely.plans.file_jobs import read_result, sum_products_to_folder, write_product
from sparsely.sinks.products import load_products, save_products
from sparsely.sinks.text import write_entries
from sparsely.sources.entries import check_lines, entries_of_lines, parse_entry_lines
from sparsely.storage import fresh_dir


def left_right_operands(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """M and N parsed from ``left_lines`` and ``right_lines``, every line validated."""
    m = parse_entry_lines(line_table(spark, tables_dir, "left_lines"))
    n = parse_entry_lines(line_table(spark, tables_dir, "right_lines"))
    return m, n


def entry_operands(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """M and N from ``left_entries`` and ``right_entries``, absent rows dropped."""
    return (stored_entries(table(spark, tables_dir, "left_entries")),
            stored_entries(table(spark, tables_dir, "right_entries")))


def read_left_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``left_lines`` validated and parsed into ``(i, j, v)``, one row per line."""
    return parse_entry_lines(line_table(spark, tables_dir, "left_lines"))


def join_entry_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of left and right entries sharing an inner index: ``k, i, j, mv, nv``."""
    m, n = entry_operands(spark, tables_dir)
    return product.join_entries(m, n)


def partial_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per joined pair of the entry tables, unsummed: ``i, j, v``."""
    m, n = entry_operands(spark, tables_dir)
    return product.partial_products(product.join_entries(m, n))


def merge_left_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``left_entries`` with repeated coordinates summed: one entry per cell."""
    return product.sum_cells(stored_entries(table(spark, tables_dir, "left_entries")))


def multiply_entry_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``left_entries x right_entries`` as a result table, one row per cell."""
    m, n = entry_operands(spark, tables_dir)
    return product.matmul(m, n)


def first_product_cells(spark: SparkSession, tables_dir: str, count: int = 1000) -> DataFrame:
    """The first ``count`` cells of ``left_entries x right_entries`` in row-major order."""
    return order.first_product_cells(*entry_operands(spark, tables_dir), count)


def highest_product_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten columns with the highest values in each row of ``left_entries x right_entries``."""
    return order.highest_of_rows(multiply_entry_tables(spark, tables_dir))


def write_left_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``left_entries`` as tab-separated text into a new folder and read it back."""
    out = fresh_dir(spark, "left-entries-text")
    write_entries(stored_entries(table(spark, tables_dir, "left_entries")), out)
    return read_result(spark, out)


def save_and_reload_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the entry tables' partial products as Parquet and read them back."""
    m, n = entry_operands(spark, tables_dir)
    out = fresh_dir(spark, "partial-products")
    save_products(product.partial_products_of(m, n), out)
    return load_products(spark, out)


def load_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``staged_products`` folder read with the entry schema given."""
    return load_products(spark, f"{tables_dir.rstrip('/')}/staged_products.parquet")


def resume_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum ``staged_products`` by cell into an ordered text result, read back."""
    out = fresh_dir(spark, "resumed-result")
    sum_products_to_folder(spark, f"{tables_dir.rstrip('/')}/staged_products.parquet", out)
    return read_result(spark, out)


def entry_tables_to_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``left_entries x right_entries`` written as ordered text, read back."""
    m, n = entry_operands(spark, tables_dir)
    out = fresh_dir(spark, "table-product")
    write_product(m, n, out)
    return read_result(spark, out)


def entry_table_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows of ``left_entries`` and ``right_entries``."""
    return stats.matrix_profile(table(spark, tables_dir, "left_entries"), "left_entries").unionByName(
        stats.matrix_profile(table(spark, tables_dir, "right_entries"), "right_entries"))


def entry_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row totals of ``left_entries x right_entries`` from right-matrix row sums."""
    m, n = entry_operands(spark, tables_dir)
    return stats.row_totals(m, n).select("i", "entries", "total")


def line_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inner index of ``left_lines x right_lines``: entries per side and products."""
    m, n = left_right_operands(spark, tables_dir)
    return fanout_by_index(m, n)


def line_hot_indices(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """The inner indices of ``left_lines x right_lines`` forming the most products."""
    m, n = left_right_operands(spark, tables_dir)
    return stats.top_inner_indices(m, n, count)


def line_product_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size forecast of ``left_lines x right_lines``."""
    m, n = left_right_operands(spark, tables_dir)
    return stats.product_size(m, n)


def line_cell_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate result cells and exact products of ``left_lines x right_lines``."""
    m, n = left_right_operands(spark, tables_dir)
    return stats.estimate_result_cells(m, n)


def line_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(left_lines x right_lines) x right_lines``: two steps through the square right matrix."""
    left = line_table(spark, tables_dir, "left_lines")
    m_lines = check_lines(left)
    m = entries_of_lines(left)
    n = parse_entry_lines(line_table(spark, tables_dir, "right_lines"))
    return product.chain(m, n, n, m_entries=m_lines)


def left_entry_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``M^T x M`` for ``left_entries``: co-occurrence of column indices within rows."""
    return product.gram(stored_entries(table(spark, tables_dir, "left_entries")))

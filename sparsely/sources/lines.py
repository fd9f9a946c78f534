"""Reading coordinate text files as numbered lines.

``read_lines`` gives one row per line of every file under a path, with the
file's path and the 1-based line number. Text is split on ``\\n`` only, so a
CRLF line keeps its carriage return for the grammar to drop.

The text is scanned once, into a staged table, so that every line is counted
and numbered from one and the same cut of the files. Spark reads each file in
splits; within a task the lines of a split arrive in order, so a
monotonically increasing id numbers them. A small table of per-split line
counts (one row per split, not per line) then turns the position within a
split into the position within the file. That table is broadcast after its
size is checked.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsely.storage import checkpoint_root, fresh_dir

# Largest per-split table that is broadcast; one row per file split (at most
# one per 128 MB of text by default), so this covers petabytes of input.
MAX_BROADCAST_SPLITS = 4_000_000


def file_path() -> Column:
    """The path of the file a row was read from, as its file system names it (not URL-escaped)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """``path`` for a reader that takes patterns, so that it names just that file."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of all files under ``path`` with their file, split start and read order.

    Columns: ``line``, ``path``, ``split``, ``seq``. ``seq`` increases with the
    read order within a task and is only meaningful inside one split.
    """
    paths = [path] if isinstance(path, str) else list(path)
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(paths)
    )
    return text.select(
        F.col("value").alias("line"),
        file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Attach 1-based line numbers to the output of ``raw_lines``.

    ``raw`` is read twice, once to count lines per split and once to number
    them, so it must be a stored table that gives the same rows each time. The split table is tiny and broadcast when within bounds, otherwise
    joined by shuffle on (path, split).
    """
    checkpoint_root(raw.sparkSession)
    splits = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    by_file = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path",
        "split",
        "first_seq",
        F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("base"),
    )
    # materialise the per-split table once (it is tiny) in the shared folder
    splits = splits.checkpoint()
    n_splits = splits.count()
    side = F.broadcast(splits) if n_splits <= MAX_BROADCAST_SPLITS else splits
    return raw.join(side, ["path", "split"]).select(
        "path",
        (F.col("base") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, path: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Numbered lines ``(path, line_no, line)`` of every file under ``path``.

    With ``relative_to``, paths are reported relative to that folder.
    """
    return store_lines(raw_lines(spark, path), relative_to)


def store_lines(raw: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Numbered lines of a scan like that of ``raw_lines``, which is read once and stored."""
    spark = raw.sparkSession
    staged = fresh_dir(spark, "lines")
    raw.write.parquet(staged)
    out = number_lines(spark.read.schema(raw.schema).parquet(staged))
    if relative_to is not None:
        out = out.withColumn("path", relative_path(F.col("path"), relative_to))
    return out


def relative_path(col, root: str):
    """The part of a file URI after the folder ``root``."""
    root = root.rstrip("/")
    # match the folder name whatever URI scheme prefix the file system adds
    tail = root.split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(col, r"\Q" + tail + r"\E/(.*)$", 1)

"""Reading tables, staging intermediate ones, and size-checked broadcasts."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsely.storage import fresh_dir

#: Rows up to which a slim table (a few numbers or short strings a row) is broadcast.
BROADCAST_ROWS = 1_000_000

#: While a table is written: shuffle files go once it is done, and Python workers and
#: Parquet writers hold little text at a time.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
ROW_GROUP_BYTES = 32 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read stored rows: nothing is computed twice, and a lost
    executor costs a reread, never another outcome. The shuffle files of the write are
    dropped as soon as it is done, so disks hold those of one step at a time.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    if _scratch:
        _scratch[-1].append(path)
    before = {name: spark.conf.get(name) for name in WRITING}
    try:
        for name, value in WRITING.items():
            spark.conf.set(name, value)
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


#: Folders of the tables staged in each open ``scratch`` block, the innermost block last.
_scratch: list[list[str]] = []


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A block whose staged tables are deleted once it ends.

    It gives a function that stages as ``staged`` does, but for use after the block. What
    leaves the block must read such tables only. After an error everything stays.
    """
    folders: list[str] = []
    outer = _scratch[-1] if _scratch else []

    def kept(df: DataFrame, name: str) -> DataFrame:
        _scratch.append(outer)
        try:
            return staged(df, name)
        finally:
            _scratch.pop()

    _scratch.append(folders)
    try:
        yield kept
    finally:
        _scratch.pop()
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows.

    Beyond that the join is left to Spark, which shuffles both sides and splits
    skewed keys. ``df`` should be staged or cheap, since it is counted here.
    """
    return F.broadcast(df) if df.count() <= rows else df


def fraction(*columns, seed: int) -> F.Column:
    """A number in (0, 1) that depends on nothing but the columns' values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def row_key() -> F.Column:
    """A document's name where ids may repeat: the hash of its doc_id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


#: Words are what lies between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: F.Column) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


_shipped: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package sent to the workers, once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = f"{tempfile.mkdtemp(prefix='sparsely-package-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def beside(rows: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` with the columns of the slim table ``other`` that has the same ``key``; null equals null."""
    other = other.withColumnRenamed(key, "_key")
    return rows.join(small(other), F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")

"""Structured Streaming over a landing folder of coordinate files.

As files land, each micro-batch (files of at most ``BATCH_BYTES`` together, or
``files_per_batch`` files if given, oldest first by modification time) is validated line by line: invalid lines go to
the quarantine with their file, line number and text; valid lines, when a
right operand is given, are multiplied by it and the batch's cell sums are
stored as one delta.

Exactly once, also across restarts: the stream's checkpoint records which
files each batch took, and every batch writes only to folders named by its
batch id, replacing them if a batch is replayed after a failure. The
current product is the per-cell sum over all deltas (``StreamStore.cells``);
``StreamStore.compact`` folds them into a base so that sum stays small.
Files that land late are taken like any other; nothing is dropped for
lateness, and a copy under another name counts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparsely.functions.entries import stored_entries
from sparsely.operators.product import DEFAULT_BROADCAST_ENTRIES, matmul, sum_cells
from sparsely.plans.landing import classify
from sparsely.schema import ENTRY_DDL, ENTRY_SCHEMA
from sparsely.sources.lines import file_path, store_lines
from sparsely.storage import list_files, path_exists


#: Text that one batch takes. A batch has a price of its own, so that a backlog of many small
#: files is taken in few of them, while a batch of large files stays bounded.
BATCH_BYTES = 64 << 20


class StreamStore:
    """Folders a landing stream writes: ``deltas/batch=<id>`` and ``quarantine/batch=<id>``.

    ``compact`` folds the deltas up to some batch ``b`` into ``base/v=<b>``;
    the product is then that base plus the deltas after ``b`` only, so
    reading it costs the same however many batches have run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def _batches(self) -> list[int]:
        """Batches written in full; one still being written has no ``_SUCCESS`` yet."""
        return sorted(int(name.split("=", 1)[1]) for name in list_files(self.spark, self.deltas)
                      if name.startswith("batch=") and path_exists(self.spark, f"{self.deltas}/{name}/_SUCCESS"))

    def _base(self) -> int | None:
        versions = [int(name.split("=", 1)[1]) for name in list_files(self.spark, self.base_path)
                    if name.startswith("v=") and path_exists(self.spark, f"{self.base_path}/{name}/_SUCCESS")]
        return max(versions) if versions else None

    def _parts(self, upto: int | None = None) -> DataFrame | None:
        """The stored base and the deltas after it (up to batch ``upto``), unsummed."""
        base = self._base()
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.base_path}/v={base}"))
        if path_exists(self.spark, self.deltas):
            deltas = self.spark.read.schema("i bigint, j bigint, v double, batch bigint").parquet(self.deltas)
            after = F.col("batch") > F.lit(-1 if base is None else base)
            if upto is not None:
                after = after & (F.col("batch") <= F.lit(upto))
            parts.append(deltas.where(after).select("i", "j", "v"))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def cells(self) -> DataFrame:
        """The product so far: the per-cell sum of the base and every later batch's delta."""
        parts = self._parts()
        if parts is None:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return sum_cells(parts)

    def compact(self) -> int | None:
        """Fold the base and all deltas written so far into a new base; returns its batch id.

        Safe while the stream runs: the batches folded are fixed by one
        listing, and a batch replayed later with the same id is already in
        the base, so it is never counted twice.
        """
        batches = self._batches()
        base = self._base()
        if not batches or (base is not None and batches[-1] <= base):
            return base
        upto = batches[-1]
        sum_cells(self._parts(upto)).write.mode("overwrite").parquet(f"{self.base_path}/v={upto}")
        return upto

    def quarantine(self) -> DataFrame:
        """Every invalid line seen so far: ``path, line_no, line``."""
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], "path string, line_no bigint, line string")
        stored = self.spark.read.schema("path string, line_no bigint, line string").parquet(self.quarantine_path)
        return stored.select("path", "line_no", "line")


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint: str,
    right: DataFrame | None = None,
    relative_to: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    sep: str = ",",
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; returns the running query.

    With ``right``, valid lines are multiplied by it; its entries are counted
    once, up front, to choose the plan. Paths are reported relative to
    ``relative_to`` when given. ``available_now`` processes what has landed
    and stops; otherwise the stream keeps polling.
    """
    n_entries = None if right is None else right.count()
    store = StreamStore(spark, store_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch, relative_to, sep)
        _keep_invalid(classified, store, batch_id)
        if right is not None:
            entries = classified.where(F.col("status") == "valid").select("i", "j", "v")
            delta = matmul(entries, right, broadcast_entries=broadcast_entries, n_entries=n_entries)
            delta.write.mode("overwrite").parquet(f"{store.deltas}/batch={batch_id}")

    return _start(_landed_lines(spark, landing_dir, files_per_batch), each_batch, checkpoint, available_now)


def _landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """A stream of the lines of files as they land, with what is needed to number them."""
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option(*most)
        # late files carry old dates; never skip a file for its age
        .option("maxFileAge", "36500d")
        .text(landing_dir)
    )
    return text.select(F.col("value").alias("line"), file_path().alias("path"), F.col("_metadata.file_block_start").alias("split"))


def _classified(batch: DataFrame, relative_to: str | None, sep: str) -> DataFrame:
    """A batch's lines, numbered and parsed; its text is read once."""
    return classify(store_lines(batch.withColumn("seq", F.monotonically_increasing_id()), relative_to), sep)


def _keep_invalid(classified: DataFrame, store: StreamStore, batch_id: int) -> None:
    invalid = classified.where(F.col("status") == "quarantined").select("path", "line_no", "line")
    invalid.write.mode("overwrite").parquet(f"{store.quarantine_path}/batch={batch_id}")


def _start(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_two_sided_stream(
    spark: SparkSession,
    landing_dir: str,
    right_folder: str,
    store_root: str,
    checkpoint: str,
    right: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
    sep: str = ",",
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
) -> StreamingQuery:
    """Keep ``M x N`` current while files land for both operands under one folder.

    Files in ``landing_dir/right_folder`` add to N, which starts as ``right``; all others add to M. One
    stream takes both in the order in which they land, so that a batch knows exactly what was there
    before. With new entries dM and dN, the product grows by ``dM x (N + dN)`` and
    ``M x dN``. Entries are stored by batch; a replayed batch replaces its own and reads only earlier ones.
    """
    store, start = StreamStore(spark, store_root), stored_entries(right)
    n_start = start.count()
    entries_path = f"{store.root}/entries"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch, landing_dir, sep)
        _keep_invalid(classified, store, batch_id)
        side = F.when(F.startswith("path", F.lit(f"{right_folder}/")), "right").otherwise("left").alias("side")
        valid = classified.where(F.col("status") == "valid").select("i", "j", "v", side)
        valid.write.mode("overwrite").partitionBy("side").parquet(f"{entries_path}/batch={batch_id}")
        stored = spark.read.schema(f"{ENTRY_DDL}, batch bigint, side string").parquet(entries_path)
        stored = stored.where(F.col("batch") <= batch_id)
        counts = {(r["new"], r["side"]): r["n"] for r in stored.groupBy((F.col("batch") == batch_id).alias("new"), "side").agg(F.count(F.lit(1)).alias("n")).collect()}

        def part(side: str, new: bool) -> tuple[DataFrame, int]:
            rows = stored.where((F.col("side") == side) & ((F.col("batch") == batch_id) if new else (F.col("batch") < batch_id)))
            return rows.select("i", "j", "v"), counts.get((new, side), 0)

        (dm, n_dm), (m, n_m), (dn, n_dn), (n, n_n) = (part(side, new) for side in ("left", "right") for new in (True, False))
        grown = []
        if n_dm:
            whole = start.unionByName(n).unionByName(dn)
            grown.append(matmul(dm, whole, broadcast_entries=broadcast_entries, m_entries=n_dm, n_entries=n_start + n_n + n_dn))
        if n_dn and n_m:
            grown.append(matmul(m, dn, broadcast_entries=broadcast_entries, m_entries=n_m, n_entries=n_dn))
        delta = sum_cells(reduce(DataFrame.unionByName, grown)) if grown else spark.createDataFrame([], ENTRY_SCHEMA)
        delta.write.mode("overwrite").parquet(f"{store.deltas}/batch={batch_id}")

    return _start(_landed_lines(spark, landing_dir, files_per_batch), each_batch, checkpoint, available_now)


def start_entry_stream(
    spark: SparkSession,
    entries_dir: str,
    right: DataFrame,
    store_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
) -> StreamingQuery:
    """Stream appended Parquet entry files, multiplying each batch by a static ``right``.

    Each batch's cell sums are one delta; the product is their per-cell sum,
    the same however the rows are split into batches.
    """
    n_entries = None if right is None else right.count()
    store = StreamStore(spark, store_root)
    stream = spark.readStream.schema(ENTRY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(entries_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        delta = matmul(batch, right, broadcast_entries=broadcast_entries, n_entries=n_entries)
        delta.write.mode("overwrite").parquet(f"{store.deltas}/batch={batch_id}")

    return _start(stream, each_batch, checkpoint, available_now)

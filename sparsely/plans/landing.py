"""Landing-folder jobs: checking, loading and merging new left-operand files.

New files of the left operand land in a folder ``.../dt=YYYY-MM-DD/...``,
sometimes late and sometimes twice under another name. These jobs work on
the folder's lines as a ``(path, line_no, line, landed_at)`` table:

* ``invalid_lines``: every line failing the entry grammar;
* ``load_with_quarantine``: valid lines as typed entries, invalid lines set
  aside with their file and line, in one pass and one write;
* ``file_report``: per file, line counts, landing time, intended day, lateness;
* ``ingest_lines``: validate a whole operand and store it once as a typed
  table for repeated products;
* ``ProductTable``: a stored product kept current by daily upserts of
  ``delta x N``, with a log of changes, from which copied files can be withdrawn.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsely.functions.entries import stored_entries
from sparsely.operators.product import DEFAULT_BROADCAST_ENTRIES, matmul
from sparsely.plans.catalog import line_table
from sparsely.schema import ENTRY_SCHEMA
from sparsely.sources.entries import check_lines, parse_entry_lines, with_parsed
from sparsely.storage import checkpoint_root, fresh_dir, list_files, path_exists, refuse_existing

CELL_DDL = "i bigint, j bigint, v double, before double, touched boolean"


def landing_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def intended_day(path: Column) -> Column:
    """The date in a path's ``dt=YYYY-MM-DD`` folder."""
    return F.to_date(F.regexp_extract(path, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def invalid_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Rows ``(path, line_no, line)`` of the lines that fail the entry grammar, text unchanged."""
    return with_parsed(lines, sep).where(~F.col("e.valid")).select("path", "line_no", "line")


def classify(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lines with their outcome: ``status`` is ``valid`` or ``quarantined``."""
    parsed = with_parsed(lines, sep)
    return parsed.select(
        "path", "line_no",
        F.when(F.col("e.valid"), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(~F.col("e.valid"), F.col("line")).alias("line"),
        F.col("e.i").alias("i"), F.col("e.j").alias("j"), F.col("e.v").alias("v"),
    )


def load_with_quarantine(lines: DataFrame, target: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Load lines into typed entries, setting invalid lines aside instead of failing.

    One pass, one write: rows go to ``target/status=valid`` (``path, line_no,
    i, j, v``) or ``target/status=quarantined`` (``path, line_no, line``).
    Returns ``(entries, quarantine)`` read back. Nothing is deduplicated.
    """
    spark = lines.sparkSession
    refuse_existing(spark, target)
    classify(lines, sep).write.mode("errorifexists").partitionBy("status").parquet(target)
    # schema given: an empty table writes no data files
    stored = spark.read.schema(
        "path string, line_no bigint, line string, i bigint, j bigint, v double, status string").parquet(target)
    entries = stored.where(F.col("status") == "valid").select("path", "line_no", "i", "j", "v")
    quarantine = stored.where(F.col("status") == "quarantined").select("path", "line_no", "line")
    return entries, quarantine


def file_report(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Per file: lines, valid, invalid, landing time (latest), intended day, and whether it is late."""
    parsed = with_parsed(lines, sep)
    per_file = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("e.valid"), F.lit(1))).alias("invalid"),
        F.max("landed_at").alias("landed_at"),
    )
    return per_file.select(
        "path",
        F.col("lines").cast("bigint"),
        (F.col("lines") - F.col("invalid")).cast("bigint").alias("valid"),
        F.col("invalid").cast("bigint"),
        "landed_at",
        intended_day(F.col("path")).alias("day"),
        (landing_day(F.col("landed_at")) > intended_day(F.col("path"))).alias("late"),
    )


def ingest_lines(lines: DataFrame, target: str, sep: str = ",") -> DataFrame:
    """Validate every line, then store ``(path, line_no, i, j, v)`` once as a Parquet table.

    Fails naming the file and line of an invalid line, before anything is
    written, and refuses an existing target. Returns the table read back.
    """
    spark = lines.sparkSession
    refuse_existing(spark, target)
    check_lines(lines, sep)
    from sparsely.sources.entries import entries_of_lines

    entries_of_lines(lines, sep, keep_source=True).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


class ProductTable:
    """A stored product ``sum_d (D_d x N)`` kept current by daily upserts.

    Cells are kept in ranges of ``range_rows`` row indices, the same for all runs on one
    table. A merge rewrites only the ranges that the day's cells fall into. Layout under ``root``:

    * ``cells/version=<n>/range=<r>`` holds the ranges that version n wrote, each cell with its
      value ``before`` and whether the version ``touched`` it: the change log comes with the cells;
    * ``ranges/version=<n>`` names the version that each range was last written by;
    * ``merged`` is an append-only log of ``(day, version)``. What it doesn't list doesn't count, so a
      rerun after a crash overwrites the unfinished version, and a logged day is never merged twice;
    * ``quarantine/day=<d>`` holds each day's invalid lines, ``deltas/version=<n>`` its cell sums, and
      ``staged/run=<id>`` the classified lines of one catch-up run, partitioned by landing
      day and outcome so that each day reads only its own files;
    * ``withdrawn/version=<n>`` lists the files whose entries version n took out again.
    """

    def __init__(self, spark: SparkSession, root: str, range_rows: int = 1 << 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_rows = range_rows
        self._days: dict | None = None
        self._version = 0
        self._ranges: dict[int, int] = {}

    def _load(self) -> dict:
        """Merged days with their versions, once the log and the current ranges are read."""
        if self._days is None:
            rows = []
            if path_exists(self.spark, f"{self.root}/merged"):
                rows = self.spark.read.schema("day date, version bigint").parquet(f"{self.root}/merged").collect()
            self._version = max((r["version"] for r in rows), default=0)
            if self._version:
                ranges = self.spark.read.schema("range bigint, version bigint").parquet(f"{self.root}/ranges/v={self._version}")
                self._ranges = {r["range"]: r["version"] for r in ranges.collect()}  # one row per range
            self._days = {r["day"]: r["version"] for r in rows if r["day"] is not None}
        return self._days

    def merged_days(self) -> set:
        return set(self._load())

    def version(self) -> int:
        self._load()
        return self._version

    def _stored(self, ranges: list[int] | None = None) -> DataFrame:
        """Current cells ``i, j, v``, of some ranges or of all."""
        self._load()
        wanted = self._ranges if ranges is None else [r for r in ranges if r in self._ranges]
        paths = [f"{self.root}/cells/version={self._ranges[r]}/range={r}" for r in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)

    def cells(self) -> DataFrame:
        """The current product, one row per cell."""
        return self._stored()

    def changes(self) -> DataFrame:
        """``landing_date, i, j, before, after`` for every cell that a merged day touched."""
        days = [(day, version) for day, version in self._load().items()]
        if not self._ranges:
            return self.spark.createDataFrame([], "landing_date date, i bigint, j bigint, before double, after double")
        days = self.spark.createDataFrame(days, "landing_date date, version bigint")  # one row per merged day
        written = self.spark.read.schema(f"{CELL_DDL}, version bigint, range bigint").parquet(f"{self.root}/cells")
        touched = written.where("touched").join(F.broadcast(days), "version")
        return touched.select("landing_date", "i", "j", "before", F.col("v").alias("after"))

    def quarantine(self) -> DataFrame:
        """Invalid lines of every merged day: ``path, line_no, line``."""
        path = f"{self.root}/quarantine"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "path string, line_no bigint, line string")
        return self.spark.read.parquet(path).select("path", "line_no", "line")

    def withdrawn(self) -> DataFrame:
        """Files taken out again, with the file that each copies: ``path, copy_of``."""
        path, schema = f"{self.root}/withdrawn", "path string, copy_of string, version bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).drop("version")
        return self.spark.read.schema(schema).parquet(path).where(F.col("version") <= self.version()).drop("version")

    def _range(self) -> Column:
        return F.floor(F.col("i") / F.lit(self.range_rows).cast("decimal(20,0)")).cast("bigint")

    def _commit(self, day, ranges: list[int], cells: DataFrame) -> None:
        """Write the new cells of some ranges as the next version, then log it."""
        version = self._version + 1
        # rebalanced, so that a range is a few files and a large one isn't a single task
        by_range = cells.withColumn("range", self._range()).hint("rebalance", "range")
        by_range.write.mode("overwrite").partitionBy("range").parquet(f"{self.root}/cells/version={version}")
        written = {int(name.split("=", 1)[1]) for name in list_files(self.spark, f"{self.root}/cells/version={version}") if name.startswith("range=")}
        now = {r: v for r, v in self._ranges.items() if r not in set(ranges)} | dict.fromkeys(written, version)
        rows = self.spark.createDataFrame(list(now.items()), "range bigint, version bigint")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/ranges/v={version}")
        log_row = self.spark.createDataFrame([(day, version)], "day date, version bigint").coalesce(1)
        log_row.write.mode("append").parquet(f"{self.root}/merged")
        self._version, self._ranges = version, now
        if day is not None:
            self._days[day] = version

    def merge_day(self, day, lines: DataFrame, right: DataFrame, sep: str = ",") -> bool:
        """Upsert ``D x N`` for one landing day's raw lines; False if the day was merged already."""
        classified = classify(lines, sep)
        return self.merge_classified(
            day,
            classified.where(F.col("status") == "valid").select("i", "j", "v"),
            classified.where(F.col("status") == "quarantined").select("path", "line_no", "line"),
            right,
        )

    def merge_classified(self, day, entries: DataFrame, invalid: DataFrame, right: DataFrame,
                         entry_count: int | None = None, right_count: int | None = None,
                         broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> bool:
        """Upsert one day's valid ``entries`` times ``right`` and keep its ``invalid`` lines.

        The counts of both operands' entries, where known, spare counting them.
        """
        if day in self.merged_days():
            return False
        invalid.write.mode("overwrite").parquet(f"{self.root}/quarantine/day={day}")
        delta = matmul(entries, right, broadcast_entries=broadcast_entries, m_entries=entry_count, n_entries=right_count)
        delta_path = f"{self.root}/deltas/version={self._version + 1}"
        delta.write.mode("overwrite").parquet(delta_path)
        delta = self.spark.read.schema(ENTRY_SCHEMA).parquet(delta_path)
        ranges = [r[0] for r in delta.select(self._range()).distinct().collect()]
        old, new = F.col("old"), F.col("new")
        both = self._stored(ranges).withColumnRenamed("v", "old").join(delta.withColumnRenamed("v", "new"), ["i", "j"], "full_outer")
        value = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(old + new)
        touched = new.isNotNull()
        self._commit(day, ranges, both.select("i", "j", value.alias("v"), F.when(touched, old).alias("before"), touched.alias("touched")))
        return True

    def withdraw_copies(self, lines: DataFrame, right: DataFrame, sep: str = ",") -> DataFrame:
        """Take the entries of files that landed twice out again; returns those files, ``path, copy_of``.

        ``lines`` and ``right`` are those the table was merged from. A sum can't be undone by subtraction where it
        is NaN or infinite, or where rounding lost something. But a row of the product depends on that row of
        the entries alone: rows that the copies touch are computed anew from the files that
        stay, and only their ranges are rewritten. Run again, it finds nothing left to do.
        """
        days = sorted(self.merged_days())
        lines = lines.where(landing_day(F.col("landed_at")).isin(days)) if days else lines.limit(0)
        done = self.withdrawn()
        found = copied_files(lines.join(done.select("path"), "path", "left_anti"))
        version = self._version + 1
        found.write.mode("overwrite").parquet(f"{self.root}/withdrawn/version={version}")
        copies = self.spark.read.schema("path string, copy_of string").parquet(f"{self.root}/withdrawn/version={version}")
        if copies.isEmpty():
            return copies
        gone = copies.select("path").union(done.select("path"))
        valid = with_parsed(lines, sep).where("e.valid").select("path", "e.*")
        rows = valid.join(copies, "path", "left_semi").select("i").distinct()
        rows_path = f"{self.root}/withdrawn_rows/version={version}"
        rows.write.mode("overwrite").parquet(rows_path)
        rows = self.spark.read.schema("i bigint").parquet(rows_path)
        ranges = [r[0] for r in rows.select(self._range()).distinct().collect()]
        anew = matmul(valid.join(gone, "path", "left_anti").join(rows, "i", "left_semi").select("i", "j", "v"), right)
        cells = self._stored(ranges).join(rows, "i", "left_anti").select("i", "j", "v").unionByName(anew)
        self._commit(None, ranges, cells.select("*", F.lit(None).cast("double").alias("before"), F.lit(False).alias("touched")))
        return copies


def copied_files(lines: DataFrame) -> DataFrame:
    """``path, copy_of`` for each file that holds the lines of one that landed before it.

    Files are copies if they have the same line numbers with the same text. The first to
    land stays, the smaller path if they landed together. Files are compared by count and two sums of
    line hashes, so their text isn't shuffled.
    """
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)"))
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), total(1).alias("a"), total(2).alias("b"), F.max("landed_at").alias("landed_at"))
    first = Window.partitionBy("lines", "a", "b").orderBy("landed_at", "path")
    return files.select("path", F.first("path").over(first).alias("copy_of")).where("path <> copy_of")


def merge_by_landing_day(lines: DataFrame, right: DataFrame, root: str, sep: str = ",",
                         broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> ProductTable:
    """Merge each UTC landing day of a landing table into the product table at ``root``, in day order.

    Lines of days not merged yet are classified once, in one pass, into a
    staging table partitioned by landing day and outcome; each day's merge
    then reads only its own partition. N is stored and counted once, since every day needs it.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    right = stored_entries(right).checkpoint()
    right_count = right.count()
    store = ProductTable(spark, root)
    done = store.merged_days()
    dated = lines.withColumn("landing_day", landing_day(F.col("landed_at")))
    if done:
        dated = dated.where(~F.col("landing_day").isin(sorted(done)))
    staged_path = f"{store.root}/staged/run={uuid.uuid4().hex[:12]}"
    parsed = with_parsed(dated, sep)
    (parsed.select(
        "landing_day",
        F.when(F.col("e.valid"), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        "path", "line_no",
        F.when(~F.col("e.valid"), F.col("line")).alias("line"),
        F.col("e.i").alias("i"), F.col("e.j").alias("j"), F.col("e.v").alias("v"),
    ).write.partitionBy("landing_day", "status").parquet(staged_path))
    # schema given: a run with no pending lines writes no data files
    staged = spark.read.schema(
        "path string, line_no bigint, line string, i bigint, j bigint, v double, landing_day date, status string"
    ).parquet(staged_path)
    counts = {
        (r["landing_day"], r["status"]): int(r["n"])
        for r in staged.groupBy("landing_day", "status").agg(F.count(F.lit(1)).alias("n")).collect()
    }  # one row per day and outcome
    for day in sorted({d for d, _ in counts}):
        on_day = staged.where(F.col("landing_day") == F.lit(day))
        store.merge_classified(
            day,
            on_day.where(F.col("status") == "valid").select("i", "j", "v"),
            on_day.where(F.col("status") == "quarantined").select("path", "line_no", "line"),
            right,
            entry_count=counts.get((day, "valid"), 0),
            right_count=right_count,
            broadcast_entries=broadcast_entries,
        )
    return store


# Jobs over a tables folder --------------------------------------------------

def inbox_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid line of the landing folder ``inbox_lines``."""
    return invalid_lines(line_table(spark, tables_dir, "inbox_lines"))


def inbox_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``inbox_lines`` with a quarantine; returns the valid typed entries."""
    entries, _ = load_with_quarantine(line_table(spark, tables_dir, "inbox_lines"), fresh_dir(spark, "inbox-load"))
    return entries


def inbox_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of ``inbox_lines``: counts, landing time, day and lateness."""
    return file_report(line_table(spark, tables_dir, "inbox_lines"))


def ingest_left_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate ``left_lines`` and store its entries once as a typed table."""
    return ingest_lines(line_table(spark, tables_dir, "left_lines"), fresh_dir(spark, "left-ingest"))


def _merged_inbox(spark: SparkSession, tables_dir: str) -> tuple[ProductTable, DataFrame, DataFrame]:
    lines = line_table(spark, tables_dir, "inbox_lines")
    right = parse_entry_lines(line_table(spark, tables_dir, "right_lines"))
    return merge_by_landing_day(lines, right, fresh_dir(spark, "inbox-product")), lines, right


def inbox_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each landing day of ``inbox_lines`` times ``right_lines`` into a stored product."""
    return _merged_inbox(spark, tables_dir)[0].cells()


def inbox_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landing day of ``inbox_lines`` changed in the stored product."""
    return _merged_inbox(spark, tables_dir)[0].changes()


def inbox_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product of ``inbox_lines`` once files that landed twice are withdrawn."""
    store, lines, right = _merged_inbox(spark, tables_dir)
    store.withdraw_copies(lines, right)
    return store.cells()

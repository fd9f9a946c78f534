"""Reading matrices: coordinate lines to typed, validated entries.

The reader checks every line before it returns any entry. Spark evaluates
lazily and would otherwise never look at a line whose entry joins nothing,
so validation is its own action: either one aggregate over all lines, or a scan
that stores the entries as it checks them (``stage_entries``), for jobs that need
both. Only when a line is invalid is its exact number worked out, from that one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsely.functions.grammar import entry_fields, entry_pattern, entry_values, strip_cr
from sparsely.schema import ENTRY_DDL
from sparsely.sources.lines import literal_path, raw_lines, read_lines
from sparsely.storage import fresh_dir


class InvalidEntryLine(ValueError):
    """A coordinate line that fails the entry grammar."""

    def __init__(self, path: str, line_no: int, line: str, invalid_lines: int = 1):
        self.path = path
        self.line_no = line_no
        self.line = line
        self.invalid_lines = invalid_lines
        super().__init__(
            f"invalid entry line {path}:{line_no}: {line!r}"
            + (f" ({invalid_lines} invalid lines in all)" if invalid_lines > 1 else "")
        )


def with_parsed(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add the parsed struct ``e = (valid, i, j, v)`` to a DataFrame with a ``line`` column.

    Built in stages (strip, split and match, cast, combine) so that each
    expensive expression, the regular expression above all, runs once per line.
    """
    base = list(lines.columns)
    staged = lines.withColumn("_text", strip_cr(F.col("line")))
    staged = staged.withColumn("_fields", entry_fields(F.col("_text"), sep)).withColumn(
        "_match", F.coalesce(F.col("_text").rlike(entry_pattern(sep)), F.lit(False)))
    staged = staged.select(
        *base, "_match",
        F.get(F.col("_fields"), 0).try_cast("bigint").alias("_i"),
        F.get(F.col("_fields"), 1).try_cast("bigint").alias("_j"),
        F.get(F.col("_fields"), 2).try_cast("double").alias("_v"),
    )
    valid = F.col("_match") & F.col("_i").isNotNull() & F.col("_j").isNotNull()
    return staged.select(
        *base,
        F.struct(valid.alias("valid"), F.when(valid, F.col("_i")).alias("i"), F.when(valid, F.col("_j")).alias("j"),
                 F.when(valid, F.col("_v")).alias("v")).alias("e"),
    )


def first_invalid_line(lines: DataFrame, order: list[str], sep: str = ",") -> tuple[int, int, dict | None]:
    """Count all lines and invalid lines, and return the first invalid one by ``order``, in one pass."""
    parsed = with_parsed(lines, sep)
    bad = ~F.col("e.valid")
    row = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, F.lit(1))).alias("n"),
        F.min(F.when(bad, F.struct(*[F.col(c) for c in order], F.col("line")))).alias("first"),
    ).collect()[0]
    if row["n"] == 0:
        return int(row["lines"]), 0, None
    return int(row["lines"]), int(row["n"]), row["first"].asDict()


def check_lines(lines: DataFrame, sep: str = ",") -> int:
    """Raise ``InvalidEntryLine`` if any row of a ``(path, line_no, line)`` table is invalid.

    Returns the number of lines, all valid.
    """
    total, n, first = first_invalid_line(lines, ["path", "line_no"], sep)
    if first is not None:
        raise InvalidEntryLine(first["path"], first["line_no"], first["line"], n)
    return total


def entries_of_lines(lines: DataFrame, sep: str = ",", keep_source: bool = False) -> DataFrame:
    """Typed entries of lines already checked (every line is valid): split and cast only."""
    i, j, v = entry_values(F.col("line"), sep)
    cols = ["path", "line_no"] if keep_source else []
    return lines.select(*cols, i.alias("i"), j.alias("j"), v.alias("v"))


def parse_entry_lines(lines: DataFrame, sep: str = ",", keep_source: bool = False) -> DataFrame:
    """Validate and parse a ``(path, line_no, line)`` table of coordinate lines.

    Fails, naming the path and line number, if any line is invalid; then
    returns ``(i, j, v)`` (or ``(path, line_no, i, j, v)`` with ``keep_source``),
    one row per line, repeats kept.
    """
    check_lines(lines, sep)
    return entries_of_lines(lines, sep, keep_source)


def check_files(spark: SparkSession, path: str | list[str], sep: str = ",") -> int:
    """Validate every line of the files under ``path``; raise on the first invalid one.

    Returns the number of lines, all valid.
    """
    total, n, first = first_invalid_line(raw_lines(spark, path), ["path", "split", "seq"], sep)
    if first is not None:
        raise _with_line_number(spark, first, n, sep)
    return total


def _with_line_number(spark: SparkSession, first: dict, n: int, sep: str) -> InvalidEntryLine:
    """The error for the first of ``n`` invalid lines: its file's lines are numbered to find it."""
    numbered = with_parsed(read_lines(spark, literal_path(first["path"])), sep)
    bad = numbered.where(~F.col("e.valid")).orderBy("line_no").select("path", "line_no", "line").first()
    if bad is None:
        return InvalidEntryLine(first["path"], -1, first["line"], n)
    return InvalidEntryLine(bad["path"], int(bad["line_no"]), bad["line"], n)


def stage_entries(spark: SparkSession, path: str | list[str], sep: str = ",") -> tuple[DataFrame, int]:
    """Check and parse coordinate files in a single scan: their entries, stored, and how many there are.

    The scan writes typed entries, and invalid lines with their place, to a new folder under the
    shared checkpoint folder. An invalid line then fails as in ``read_entries``.
    """
    parsed = with_parsed(raw_lines(spark, path), sep)
    bad = F.when(~F.col("e.valid"), F.struct("path", "split", "seq", "line")).alias("invalid")
    target = fresh_dir(spark, "entries")
    parsed.select("e.i", "e.j", "e.v", bad).write.parquet(target)
    stored = spark.read.schema(f"{ENTRY_DDL}, invalid struct<path: string, split: bigint, seq: bigint, line: string>").parquet(target)
    lines, n, first = stored.agg(F.count(F.lit(1)), F.count("invalid"), F.min("invalid")).first()
    if first is not None:
        raise _with_line_number(spark, first.asDict(), n, sep)
    return stored.select("i", "j", "v"), lines


def read_entries(spark: SparkSession, path: str | list[str], sep: str = ",", validate: bool = True) -> DataFrame:
    """Scan coordinate text files (one file or a folder) into ``(i, j, v)`` entries.

    Every line is validated first (one parallel pass); an invalid line fails
    the read with its file and line number, even if its entry would join
    nothing. The returned DataFrame is lazy and re-reads the text.
    """
    if validate:
        check_files(spark, path, sep)
    raw = raw_lines(spark, path).select("line")
    return entries_of_lines(raw, sep)


def read_sourced_entries(spark: SparkSession, path: str | list[str], sep: str = ",",
                         relative_to: str | None = None) -> DataFrame:
    """Validated entries that keep their file and line: ``(path, line_no, i, j, v)``."""
    check_files(spark, path, sep)
    return entries_of_lines(read_lines(spark, path, relative_to), sep, keep_source=True)

"""Writing matrices as coordinate text.

Each entry becomes one ``i<TAB>j<TAB>v`` line, no header, in a folder that
must not exist yet. Values print in Java's notation and in the shortest form
that reads back to the same double (``19.0``, ``1.0E7``, ``1.0E-4``, ``NaN``,
``Infinity``, ``-0.0``; see ``functions.formatting``). The write is
parallel, one part file per partition and no shuffle; an ordered DataFrame
(``order_cells``, ``matmul_ordered``) gives part files that are in order
when read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.functions.formatting import with_double_text
from sparsely.storage import refuse_existing


def entry_lines(entries: DataFrame, sep: str = "\t") -> DataFrame:
    """One text column ``value`` per entry: ``i<sep>j<sep>v``."""
    texted = with_double_text(entries.select("i", "j", "v"), "v", "v_text")
    return texted.select(F.concat_ws(sep, F.col("i").cast("string"), F.col("j").cast("string"),
                                     F.col("v_text")).alias("value"))


def write_entries(entries: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``(i, j, v)`` entries as header-less delimited lines into a new folder."""
    refuse_existing(entries.sparkSession, path)
    entry_lines(entries, sep).write.mode("errorifexists").option("lineSep", "\n").text(path)

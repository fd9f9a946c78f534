"""Column expressions for the coordinate-line grammar.

A matrix file holds one entry per line, ``i,j,v``: two signed integer indices
and a decimal value. After one trailing carriage return is dropped, a line is
valid when it matches ``ENTRY_PATTERN`` and both indices fit in a signed
64-bit integer. Anything after the third field is ignored.

Everything here is a built-in Spark expression, so parsing and checking run
inside whole-stage code generation, one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The entry grammar: optional sign and ASCII digits for each index; the value
# is NaN, Infinity or a decimal with optional point and exponent; an optional
# fourth field of anything follows. (?s) lets the trailing field hold any
# character, and \z anchors at the true end of the line.
ENTRY_PATTERN = (
    r"^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)(,.*)?\z"
)


def entry_pattern(sep: str = ",") -> str:
    """The grammar with another field separator, e.g. a tab for result files."""
    if sep == ",":
        return "(?s)" + ENTRY_PATTERN
    esc = "\\t" if sep == "\t" else "\\Q" + sep + "\\E"
    return "(?s)" + ENTRY_PATTERN.replace(",", esc)


def strip_cr(line: Column) -> Column:
    """Drop exactly one trailing carriage return, as a CRLF file leaves it."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def entry_fields(line: Column, sep: str = ",") -> Column:
    """Split a (CR-stripped) line into at most four fields; the fourth is the ignored rest."""
    pattern = "\\t" if sep == "\t" else "\\Q" + sep + "\\E"
    return F.split(line, pattern, 4)


def parse_entry(line: Column, sep: str = ",") -> Column:
    """A struct ``(valid, i, j, v)`` for one raw line.

    ``valid`` is true only when the line matches the grammar and both indices
    fit in 64 bits; ``i``, ``j`` and ``v`` are null for an invalid line. The
    value is Java's nearest double, so NaN, the infinities and -0.0 survive.
    """
    text = strip_cr(line)
    fields = entry_fields(text, sep)
    i = F.get(fields, 0).try_cast("bigint")
    j = F.get(fields, 1).try_cast("bigint")
    matches = F.coalesce(text.rlike(entry_pattern(sep)), F.lit(False))
    valid = matches & i.isNotNull() & j.isNotNull()
    v = F.get(fields, 2).try_cast("double")
    return F.struct(
        valid.alias("valid"),
        F.when(valid, i).alias("i"),
        F.when(valid, j).alias("j"),
        F.when(valid, v).alias("v"),
    )


def is_valid_entry_line(line: Column, sep: str = ",") -> Column:
    """True when a raw line is a valid entry under the grammar."""
    return parse_entry(line, sep).getField("valid")


def entry_values(line: Column, sep: str = ",") -> tuple[Column, Column, Column]:
    """``(i, j, v)`` of a line already known to be valid: a split and three casts, no regex."""
    fields = entry_fields(strip_cr(line), sep)
    return (F.get(fields, 0).cast("bigint"), F.get(fields, 1).cast("bigint"), F.get(fields, 2).cast("double"))

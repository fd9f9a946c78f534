"""Printing doubles as the shortest decimal that reads back to the same value.

The text form is Java's: ``19.0``, ``0.001``, ``9999999.0``, ``1.0E7``,
``1.0E-4``, ``4.9E-324``, ``NaN``, ``Infinity``, ``-0.0``: plain decimal
notation for magnitudes in [10^-3, 10^7), otherwise ``d.dddE[-]n``, always
with at least one digit after the point.

Spark casts a double to text with the JVM's ``Double.toString``; before Java
19 that sometimes prints more digits than needed (``1e23`` comes out as
``9.999999999999999E22``, some values get 18 digits). Such texts have 16 or
more significant digits, so only those are probed: Java's digit string,
rounded half up to one digit fewer, is cast back; if it still gives the
same double, a binary search over the digit count (four probes) finds the
shortest rounding of two or more digits that does. The result is laid out in
Java's notation. Everything is built-in string and integer expressions in
generated code; a value whose Java text has 16 characters or fewer costs one
cast and a length, a longer one a split of its text and one probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's text has at most this many significant digits when it is already shortest.
SHORT_DIGITS = 15

# Java's digits (_D18, padded to 18 with zeros) rounded half up to `k` digits; may carry to k+1.
_ROUNDED = ("(cast(substring(_D18, 1, {k}) AS bigint) "
            "+ cast(substring(_D18, {k} + 1, 1) >= '5' AS bigint))")
# That rounding scaled by the decimal exponent and cast back: equal to the value?
_READS_BACK = ("cast(concat(_sign, cast(" + _ROUNDED + " AS string), 'E', cast(_e10 - {k} + 1 AS string)) "
               "AS double) = {v}")


def _least_count(col: str, lo: int = 2, hi: int = 17) -> Column:
    """The least digit count in [lo, hi] whose rounding reads back, as a nested CASE.

    Reading back holds for every count from the least one up, and 17 digits
    always read back, so each level halves the range: four probes per value.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    probe = F.expr(_READS_BACK.format(k=str(mid), v=f"`{col}`"))
    return F.when(probe, _least_count(col, lo, mid)).otherwise(_least_count(col, mid + 1, hi))


def with_double_text(df: DataFrame, col: str = "v", out: str = "v_text") -> DataFrame:
    """Add ``out``: column ``col`` printed as Java prints it, in the shortest form that reads back."""
    v = F.col(col)
    staged = df.withColumn("_java", v.cast("string"))
    long_text = (F.length("_java") > 16) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v != 0.0)
    # Java's text split into sign, mantissa digits and decimal exponent (long texts only)
    unsigned = F.when(F.col("_java").startswith("-"), F.substring(F.col("_java"), 2, 40)).otherwise(F.col("_java"))
    mantissa = F.substring_index(unsigned, "E", 1)
    exponent = F.when(unsigned.contains("E"), F.substring_index(unsigned, "E", -1).cast("int")).otherwise(F.lit(0))
    staged = staged.withColumn("_sign", F.when(v < 0, F.lit("-")).otherwise(F.lit(""))).withColumn(
        "_all", F.when(long_text, F.translate(mantissa, ".", ""))).withColumn(
        "_point", F.when(long_text, F.instr(mantissa, ".") + exponent))
    staged = staged.withColumn("_lead", F.length("_all") - F.length(F.ltrim(F.col("_all"), F.lit("0"))))
    staged = staged.withColumn("_D", F.rtrim(F.ltrim(F.col("_all"), F.lit("0")), F.lit("0"))).withColumn(
        "_e10", F.col("_point") - 2 - F.col("_lead"))
    staged = staged.withColumn("_D18", F.rpad(F.col("_D"), 18, "0"))
    # one digit fewer reads back: Java's text is not the shortest, so search
    fewer = F.least(F.length("_D") - 1, F.lit(17))
    probe_fewer = F.expr(_READS_BACK.format(k="_fewer", v=f"`{col}`"))
    staged = staged.withColumn("_fewer", fewer).withColumn(
        "_search", F.coalesce(F.when(F.length("_D") > SHORT_DIGITS, probe_fewer), F.lit(False)))
    # bisect the least digit count in [2, 17] that reads back; the CASE tree runs only when searching
    staged = staged.withColumn("_lo", F.when(F.col("_search"), _least_count(col)))
    # the chosen rounding: its digits (a carry adds one) and the exponent of its first digit
    staged = staged.withColumn("_m", F.expr("cast(" + _ROUNDED.format(k="_lo") + " AS string)"))
    staged = staged.withColumn("_digits", F.rtrim(F.col("_m"), F.lit("0"))).withColumn(
        "_exp", F.col("_e10") + F.length("_m") - F.col("_lo"))
    decimal = F.expr(
        "CASE WHEN _exp >= 0 THEN concat(_sign, rpad(substring(_digits, 1, _exp + 1), _exp + 1, '0'), '.', "
        "CASE WHEN length(_digits) > _exp + 1 THEN substring(_digits, _exp + 2) ELSE '0' END) "
        "ELSE concat(_sign, '0.', repeat('0', -_exp - 1), _digits) END")
    scientific = F.expr(
        "concat(_sign, substring(_digits, 1, 1), '.', CASE WHEN length(_digits) > 1 THEN substring(_digits, 2) ELSE '0' END, "
        "'E', cast(_exp AS string))")
    in_decimal_range = (F.abs(v) >= 1e-3) & (F.abs(v) < 1e7)
    text = (F.when(~F.col("_search"), F.col("_java"))
            .when(in_decimal_range, decimal)
            .otherwise(scientific))
    temps = ["_java", "_sign", "_all", "_point", "_lead", "_D", "_e10", "_D18", "_fewer", "_search",
             "_lo", "_m", "_digits", "_exp"]
    return staged.withColumn(out, text).drop(*temps)

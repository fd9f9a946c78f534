"""The entry grammar: which lines are accepted, and how they parse."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparsely.functions.grammar import parse_entry

ACCEPT = ["0,1,2.5", "0,1,2", "-1,+2,1e3", "0,1,.5", "0,1,NaN", "0,1,Infinity", "0,1,-Infinity",
          "0,1,2.5,x", "0,1,2.5,", "2147483648,1,2", "0,1,2.5\r", "007,+08,3.", "0,1,-0.0",
          "9223372036854775807,-9223372036854775808,1"]
REJECT = ["0,1", "0,,2.5", "0,1,", "0, 1, 2.5", "1.0,1,2", "i,j,v", "0,1,Inf", "0,1,2.5d", '"0",1,2.5',
          "9223372036854775808,1,2", ",0,1,2.5", "0,1,0x1.8p1", "", "0,1,2.5 ", "0\t1\t2.5", "0,1,nan",
          "0,1,infinity", "１,2,3", "0,1,2.5\r\r", "7;3;1.5", "0,1,1e"]


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return df.select("line", parse_entry(F.col("line")).alias("e")).collect()


def test_accepts(spark):
    for row in parse(spark, ACCEPT):
        assert row.e.valid, row.line


def test_rejects(spark):
    for row in parse(spark, REJECT):
        assert not row.e.valid, row.line
        assert row.e.i is None and row.e.j is None and row.e.v is None


def test_values(spark):
    got = {r.line: r.e for r in parse(spark, ["007,+08,3.", "0,1,-0.0", "0,1,NaN", "-1,+2,1e3", "1,2,.5,tag"])}
    assert (got["007,+08,3."].i, got["007,+08,3."].j, got["007,+08,3."].v) == (7, 8, 3.0)
    assert math.copysign(1.0, got["0,1,-0.0"].v) == -1.0
    assert math.isnan(got["0,1,NaN"].v)
    assert (got["-1,+2,1e3"].i, got["-1,+2,1e3"].j, got["-1,+2,1e3"].v) == (-1, 2, 1000.0)
    assert got["1,2,.5,tag"].v == 0.5


@pytest.mark.parametrize("literal", ["0.1", "1e300", "4.9e-324", "123456789012345678901234567890", "2.2250738585072014E-308"])
def test_nearest_double(spark, literal):
    row = parse(spark, [f"0,0,{literal}"])[0]
    assert row.e.v == float(literal)


def test_line_table_failure_names_path_and_line(spark):
    from sparsely.sources.entries import InvalidEntryLine, parse_entry_lines

    # made-up lines of two files; the second file's third line is a header
    rows = [("m/a.csv", n, "0,0,1") for n in range(1, 6)] + [("m/b.csv", 1, "0,1,2"), ("m/b.csv", 2, "1,1,2"),
                                                            ("m/b.csv", 3, "i,j,v"), ("m/b.csv", 4, "")]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    with pytest.raises(InvalidEntryLine) as err:
        parse_entry_lines(lines)
    assert (err.value.path, err.value.line_no, err.value.line, err.value.invalid_lines) == ("m/b.csv", 3, "i,j,v", 2)

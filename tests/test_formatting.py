"""Printing values: Java's notation, shortest form that reads back."""

from __future__ import annotations

import os
import random
import struct

import pytest

from sparsely.functions.formatting import with_double_text
from sparsely.sinks.text import write_entries
from tests.helpers import read_text_lines

CASES = [
    (19.0, "19.0"), (100.0, "100.0"), (0.001, "0.001"), (9999999.0, "9999999.0"), (1e7, "1.0E7"),
    (1e-4, "1.0E-4"), (-2.5, "-2.5"), (0.0, "0.0"), (-0.0, "-0.0"), (float("nan"), "NaN"),
    (float("inf"), "Infinity"), (float("-inf"), "-Infinity"), (1e300, "1.0E300"), (5e-324, "4.9E-324"),
    (1e23, "1.0E23"), (-1e23, "-1.0E23"), (8.41e21, "8.41E21"), (0.1 + 0.2, "0.30000000000000004"),
    (123456789.0, "1.23456789E8"), (2.0 ** -44, "5.684341886080802E-14"), (1.7976931348623157e308, "1.7976931348623157E308"),
    (2.1555643565556067e17, "2.1555643565556067E17"), (-1.0833018162765969e18, "-1.0833018162765969E18"),
]


def test_known_values(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "id int, v double")
    got = {r.id: r.v_text for r in with_double_text(df).collect()}
    for i, (_, text) in enumerate(CASES):
        assert got[i] == text, (CASES[i], got[i])


def test_random_values_read_back_and_are_short(spark):
    rng = random.Random(11)
    vals = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    vals += [rng.randrange(1, 400) / 8 * rng.randrange(1, 400) / 1000 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for r in with_double_text(df).collect():
        back = float(r.v_text)
        assert back == r.v or (back != back and r.v != r.v)
        if r.v == r.v and abs(r.v) != float("inf") and r.v != 0:
            # no shorter digit string reads back (Python's repr is a shortest one)
            digits = r.v_text.lstrip("-").split("E")[0].replace(".", "").strip("0")
            shortest = repr(r.v).lstrip("-").split("e")[0].replace(".", "").strip("0")
            assert len(digits) <= max(len(shortest), 2)


@pytest.mark.parametrize("sep", ["\t", ","])
def test_written_lines(spark, workdir, sep):
    df = spark.createDataFrame([(0, 1, 1e23), (2, -3, -0.0), (4, 5, float("nan"))], "i bigint, j bigint, v double")
    out = os.path.join(workdir, "out")
    write_entries(df.coalesce(1), out, sep)
    assert read_text_lines(out) == [sep.join(x) for x in [("0", "1", "1.0E23"), ("2", "-3", "-0.0"), ("4", "5", "NaN")]]

"""Line numbers of text files stay exact when Spark reads one file in many splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparsely.sources.entries import InvalidEntryLine, read_entries
from sparsely.sources.lines import read_lines
from tests.helpers import write_text


def small_splits(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    return old


def test_numbers_across_splits(spark, workdir):
    lines_a = [f"{n},{n % 7},{n}.5" + ("\r" if n % 11 == 0 else "") for n in range(1, 4001)]
    lines_b = [f"{n},1,2,comment {n}" for n in range(1, 301)]
    write_text(os.path.join(workdir, "m", "a.csv"), lines_a)
    write_text(os.path.join(workdir, "m", "b.csv"), lines_b)
    old = small_splits(spark)
    try:
        assert spark.read.text(os.path.join(workdir, "m")).rdd.getNumPartitions() > 10
        got = read_lines(spark, os.path.join(workdir, "m"), relative_to=workdir)
        rows = {(r.path, r.line_no): r.line for r in got.collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    expected = {("m/a.csv", n + 1): line for n, line in enumerate(lines_a)}
    expected.update({("m/b.csv", n + 1): line for n, line in enumerate(lines_b)})
    assert rows == expected


def test_bad_line_deep_in_a_split_file(spark, workdir):
    lines = [f"{n},0,1" for n in range(1, 3001)]
    lines[2345] = "2346,0,1e"
    write_text(os.path.join(workdir, "m", "a.csv"), lines)
    old = small_splits(spark)
    try:
        try:
            read_entries(spark, os.path.join(workdir, "m"))
            raised = None
        except InvalidEntryLine as err:
            raised = err
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert raised is not None and raised.line_no == 2346 and raised.line == "2346,0,1e"


def test_entries_of_split_files(spark, workdir):
    lines = [f"{n},{n % 5},{n}" for n in range(1, 2001)]
    write_text(os.path.join(workdir, "m", "a.csv"), lines)
    old = small_splits(spark)
    try:
        total = read_entries(spark, os.path.join(workdir, "m")).agg(F.count("*"), F.sum("v")).collect()[0]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert (total[0], total[1]) == (2000, sum(range(1, 2001)))

"""Small exact cases: each product written by the file job and compared as text."""

from __future__ import annotations

import os

import pytest

from sparsely.operators.product import matmul
from sparsely.plans.file_jobs import multiply_files
from tests.helpers import read_text_lines, write_text

# (name, M lines, N lines, expected result lines in output order, commas for tabs)
CASES = [
    ("dense", ["0,0,1", "0,1,2", "1,0,3", "1,1,4"], ["0,0,5", "0,1,6", "1,0,7", "1,1,8"],
     ["0,0,19.0", "0,1,22.0", "1,0,43.0", "1,1,50.0"]),
    ("rectangular", ["0,0,1", "0,2,2", "1,1,3", "1,3,9"], ["0,1,4", "1,0,5", "2,1,6", "4,0,7"],
     ["0,1,16.0", "1,0,15.0"]),
    ("disjoint", ["0,0,1"], ["1,0,1"], []),
    ("empty", [], ["0,0,1"], []),
    ("duplicates", ["0,0,1", "0,0,2"], ["0,0,10", "0,0,10"], ["0,0,60.0"]),
    ("zeros", ["0,0,1", "0,1,-1", "1,0,0"], ["0,0,5", "1,0,5"], ["0,0,0.0", "1,0,0.0"]),
    ("negative_zero", ["0,0,-1"], ["0,0,0"], ["0,0,0.0"]),
    ("non_finite", ["0,0,Infinity", "1,1,NaN", "2,2,1e308", "3,9,NaN"], ["0,0,0", "0,1,2", "1,0,1", "2,0,10"],
     ["0,0,NaN", "0,1,Infinity", "1,0,NaN", "2,0,Infinity"]),
    ("ordering", ["10,0,1", "2,0,2", "-1,0,3"], ["0,10,1", "0,2,2"],
     ["-1,2,6.0", "-1,10,3.0", "2,2,4.0", "2,10,2.0", "10,2,2.0", "10,10,1.0"]),
    ("extreme_indices", ["2147483647,-2147483648,2"], ["-2147483648,0,3"], ["2147483647,0,6.0"]),
    ("formatting", ["0,0,1"], ["0,0,1e7", "0,1,1e-4", "0,2,9999999", "0,3,0.001", "0,4,-2.5"],
     ["0,0,1.0E7", "0,1,1.0E-4", "0,2,9999999.0", "0,3,0.001", "0,4,-2.5"]),
    ("square", ["0,1,2", "1,0,3"], ["0,1,2", "1,0,3"], ["0,0,6.0", "1,1,6.0"]),
]


@pytest.mark.parametrize("name,m,n,expected", CASES, ids=[c[0] for c in CASES])
def test_file_job_small_case(spark, workdir, name, m, n, expected):
    mp = write_text(os.path.join(workdir, "m", "part.csv"), m)
    np_ = write_text(os.path.join(workdir, "n", "part.csv"), n)
    out = os.path.join(workdir, "out")
    multiply_files(spark, mp, np_, out)
    assert read_text_lines(out) == [e.replace(",", "\t") for e in expected]


@pytest.mark.parametrize("strategy", ["broadcast", "rows", "shuffle"])
@pytest.mark.parametrize("name,m,n,expected", CASES, ids=[c[0] for c in CASES])
def test_every_strategy_small_case(spark, name, m, n, expected, strategy):
    def entries(lines):
        rows = [(int(a), int(b), float(c)) for a, b, c in (x.split(",") for x in lines)]
        return spark.createDataFrame(rows, "i bigint, j bigint, v double")

    got = matmul(entries(m), entries(n), strategy=strategy).orderBy("i", "j").collect()
    exp = [(int(a), int(b), float(c.replace("E", "e"))) for a, b, c in (x.split(",") for x in expected)]
    assert [(r.i, r.j) for r in got] == [(a, b) for a, b, _ in exp]
    for r, (_, _, v) in zip(got, exp):
        assert (r.v == v) or (r.v != r.v and v != v)
        if v == 0.0:
            assert str(r.v) == "0.0"


def test_square_of_one_path(spark, workdir):
    a = write_text(os.path.join(workdir, "a", "part.csv"), ["0,1,2", "1,0,3"])
    out = os.path.join(workdir, "out")
    multiply_files(spark, a, a, out)
    assert read_text_lines(out) == ["0\t0\t6.0", "1\t1\t6.0"]

"""The file job's contract: validation first, refusal to overwrite, staging, folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparsely.operators.order import summed_in_order
from sparsely.plans.file_jobs import multiply_files, read_result, sum_products_to_folder
from sparsely.plans.cli import main
from sparsely.sinks.products import load_products
from sparsely.sources.entries import InvalidEntryLine, read_entries
from tests.helpers import read_text_lines, write_text

DENSE_M = ["0,0,1", "0,1,2", "1,0,3", "1,1,4"]
DENSE_N = ["0,0,5", "0,1,6", "1,0,7", "1,1,8"]
DENSE_C = ["0\t0\t19.0", "0\t1\t22.0", "1\t0\t43.0", "1\t1\t50.0"]


def test_bad_line_without_partner_fails(spark, workdir):
    m = write_text(os.path.join(workdir, "m", "a.csv"), ["0,1,2.5", "0,9,zzz"])
    n = write_text(os.path.join(workdir, "n", "a.csv"), ["1,1,2"])
    out = os.path.join(workdir, "out")
    with pytest.raises(InvalidEntryLine) as err:
        multiply_files(spark, m, n, out)
    assert err.value.line_no == 2 and err.value.path.endswith("m/a.csv") and err.value.line == "0,9,zzz"
    assert not os.path.exists(out)


def test_bad_line_number_in_a_folder(spark, workdir):
    write_text(os.path.join(workdir, "m", "a.csv"), ["0,0,1"] * 50)
    write_text(os.path.join(workdir, "m", "b.csv"), ["0,0,1"] * 30 + ["0,0,Inf"] + ["0,0,1"] * 5)
    with pytest.raises(InvalidEntryLine) as err:
        read_entries(spark, os.path.join(workdir, "m"))
    assert err.value.path.endswith("m/b.csv") and err.value.line_no == 31


@pytest.mark.parametrize("which", ["out", "products"])
def test_existing_destination_refused_untouched(spark, workdir, which):
    m = write_text(os.path.join(workdir, "m.csv"), DENSE_M)
    n = write_text(os.path.join(workdir, "n.csv"), DENSE_N)
    out, products = os.path.join(workdir, "out"), os.path.join(workdir, "products")
    existing = out if which == "out" else products
    os.makedirs(existing)
    marker = write_text(os.path.join(existing, "keep.txt"), ["keep"])
    with pytest.raises(FileExistsError):
        multiply_files(spark, m, n, out, products)
    assert os.listdir(existing) == ["keep.txt"] and open(marker).read() == "keep\n"


def test_folder_of_files_same_as_one_file(spark, workdir):
    one = write_text(os.path.join(workdir, "one.csv"), DENSE_M)
    write_text(os.path.join(workdir, "many", "a.csv"), DENSE_M[:1])
    write_text(os.path.join(workdir, "many", "sub", "b.csv"), DENSE_M[1:3])
    write_text(os.path.join(workdir, "many", "c.csv"), DENSE_M[3:])
    n = write_text(os.path.join(workdir, "n.csv"), DENSE_N)
    multiply_files(spark, one, n, os.path.join(workdir, "o1"))
    multiply_files(spark, os.path.join(workdir, "many"), n, os.path.join(workdir, "o2"))
    assert read_text_lines(os.path.join(workdir, "o1")) == read_text_lines(os.path.join(workdir, "o2")) == DENSE_C


def test_staged_products_stay(spark, workdir):
    m = write_text(os.path.join(workdir, "m.csv"), DENSE_M)
    n = write_text(os.path.join(workdir, "n.csv"), DENSE_N)
    out, products = os.path.join(workdir, "out"), os.path.join(workdir, "products")
    multiply_files(spark, m, n, out, products)
    assert read_text_lines(out) == DENSE_C
    assert load_products(spark, products).count() == 8
    again = os.path.join(workdir, "again")
    sum_products_to_folder(spark, products, again)
    assert read_text_lines(again) == DENSE_C
    assert load_products(spark, products).count() == 8


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_any_partition_count(spark, workdir, partitions):
    m = write_text(os.path.join(workdir, "m.csv"), DENSE_M)
    n = write_text(os.path.join(workdir, "n.csv"), DENSE_N)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        multiply_files(spark, m, n, os.path.join(workdir, "out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert read_text_lines(os.path.join(workdir, "out")) == DENSE_C


def test_order_across_part_files(spark, workdir):
    lines = [f"{i},{k},1" for i in range(-50, 50) for k in (0, 1)]
    m = write_text(os.path.join(workdir, "m.csv"), lines)
    n = write_text(os.path.join(workdir, "n.csv"), [f"{k},{j},2" for k in (0, 1) for j in (12, 3, -7)])
    out = os.path.join(workdir, "out")
    multiply_files(spark, m, n, out)
    got = [tuple(int(x) for x in line.split("\t")[:2]) for line in read_text_lines(out)]
    assert got == sorted(got) and len(got) == 300
    back = read_result(spark, out).agg(F.sum("v")).collect()[0][0]
    assert back == 300 * 4.0


def test_cli_exit_status(spark, workdir):
    m = write_text(os.path.join(workdir, "m.csv"), DENSE_M)
    bad = write_text(os.path.join(workdir, "bad.csv"), ["0,0,1", "header"])
    n = write_text(os.path.join(workdir, "n.csv"), DENSE_N)
    assert main([m, n, os.path.join(workdir, "p"), os.path.join(workdir, "o")], spark) == 0
    assert read_text_lines(os.path.join(workdir, "o")) == DENSE_C
    assert main([bad, n, "-", os.path.join(workdir, "o2")], spark) == 1
    assert not os.path.exists(os.path.join(workdir, "o2"))
    assert main([m, n, "-", os.path.join(workdir, "o")], spark) == 1


def test_stored_products_are_summed_and_ordered_in_one_shuffle(spark, workdir):
    rows = [(k * 7 % 10 - 3, k % 3, 1.0) for k in range(300)]
    spark.createDataFrame(rows, "i bigint, j bigint, v double").write.parquet(f"{workdir}/products")
    cells = summed_in_order(load_products(spark, f"{workdir}/products"))
    assert cells._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in cells.collect()] == [(i, j, 10.0) for i in range(-3, 7) for j in range(3)]

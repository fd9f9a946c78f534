"""Any file name, changing splits, stores read while written, and plans for operands of any size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparsely.operators import skew
from sparsely.operators.order import first_cells, first_product_cells
from sparsely.operators.product import matmul, merge_repeats
from sparsely.operators.stats import disagreeing_rows, product_size
from sparsely.plans.file_jobs import multiply_files
from sparsely.plans.landing import load_with_quarantine
from sparsely.sources.entries import InvalidEntryLine, read_entries
from sparsely.sources.lines import read_lines
from sparsely.streaming.landing import StreamStore, start_landing_stream
from tests.helpers import write_text

ENTRIES = "i bigint, j bigint, v double"


@pytest.mark.parametrize("name", ["a b.csv", "a%2Fb.csv", "a[1].csv", "a+b.csv"])
def test_invalid_line_is_named_in_any_file(spark, workdir, name):
    write_text(os.path.join(workdir, "in", name), ["1,1,1", "broken"])
    with pytest.raises(InvalidEntryLine) as error:
        read_entries(spark, os.path.join(workdir, "in"))
    assert name in str(error.value) and "2" in str(error.value)


def test_landing_stream_takes_any_file_name_and_a_large_right_operand(spark, workdir):
    for name in ("x y.csv", "x[2].csv"):
        write_text(os.path.join(workdir, "in", name), ["1,0,2", "bad line"])
    right = spark.createDataFrame([(0, 5, 3.0)], ENTRIES)
    start_landing_stream(spark, f"{workdir}/in", f"{workdir}/store", f"{workdir}/ck", right, f"{workdir}/in", broadcast_entries=0).awaitTermination()
    store = StreamStore(spark, f"{workdir}/store")
    assert [tuple(r) for r in store.cells().collect()] == [(1, 5, 12.0)]
    assert {(r.path, r.line_no) for r in store.quarantine().collect()} == {("x y.csv", 2), ("x[2].csv", 2)}


def test_lines_are_whole_when_splits_change(spark, workdir):
    write_text(f"{workdir}/in/a.csv", [f"{k},0,1" for k in range(20_000)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        lines = read_lines(spark, f"{workdir}/in")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
        wrong = lines.where(F.col("line") != F.concat((F.col("line_no") - 1).cast("string"), F.lit(",0,1"))).count()
        assert (lines.count(), wrong) == (20_000, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_compacting_leaves_a_batch_that_is_being_written(spark, workdir):
    store, one = StreamStore(spark, workdir), spark.createDataFrame([(0, 0, 1.0)], ENTRIES)
    one.write.parquet(f"{store.deltas}/batch=0")
    os.makedirs(f"{store.deltas}/batch=1/_temporary")
    assert store.compact() == 0
    one.write.mode("overwrite").parquet(f"{store.deltas}/batch=1")
    assert store.cells().first().v == 2.0


def test_every_hot_index_is_split_and_copies_spread(spark):
    m = spark.range(0, 3000, numPartitions=12).select(F.lit(1).cast("long").alias("i"), (F.col("id") % 30).alias("j"), F.lit(1.0).alias("v"))
    n = spark.range(0, 300).select((F.col("id") % 30).alias("i"), F.lit(2).cast("long").alias("j"), F.lit(1.0).alias("v"))
    hot = skew.hot_inner_indices(m, n, task_products=100)
    assert len(hot) == 30
    left, _ = skew.salt_sides(m, n, hot, task_products=100)
    assert left.where("k = 0").select("salt").distinct().count() > 2
    assert matmul(m, n, strategy="rows", broadcast_entries=0, task_products=100).first().v == 30_000.0


def test_first_cells_need_only_the_first_rows(spark):
    m = spark.createDataFrame([(k, k % 7, 1.0) for k in range(-20, 60)], ENTRIES)
    n = spark.createDataFrame([(k, c, 2.0) for k in range(0, 7, 2) for c in range(3)], ENTRIES)
    for count in (10, 1000):
        assert first_product_cells(m, n, count).collect() == first_cells(matmul(m, n), count).collect()


def test_audit_lists_just_the_altered_row(spark):
    m = spark.createDataFrame([(k, k % 5, 0.1 * k) for k in range(40)], ENTRIES)
    n = spark.createDataFrame([(k % 5, k, 0.3) for k in range(20)], ENTRIES)
    cells = matmul(m, n)
    assert disagreeing_rows(m, n, cells).count() == 0
    altered = cells.withColumn("v", F.when(F.expr("i = 7 and j = 2"), F.col("v") + 0.001).otherwise(F.col("v")))
    assert [r.i for r in disagreeing_rows(m, n, altered).collect()] == [7]
    assert [r.stored for r in disagreeing_rows(m, n, cells.where("i <> 3")).collect()] == [None]


def test_empty_inputs_and_equal_destinations(spark, workdir):
    none = spark.createDataFrame([], ENTRIES)
    assert tuple(product_size(none, none).first())[:2] == (0, 0)
    lines = spark.createDataFrame([], "path string, line_no bigint, line string")
    assert [t.count() for t in load_with_quarantine(lines, f"{workdir}/load")] == [0, 0]
    with pytest.raises(ValueError):
        multiply_files(spark, "left", "right", f"{workdir}/out", f"{workdir}/out/")


def test_a_large_product_is_dealt_to_as_many_tasks_as_it_needs(spark):
    entries = spark.range(900).select((F.col("id") % 3).alias("i"), F.floor(F.col("id") / 3).alias("j"), F.lit(1.0).alias("v"))
    other = entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    cells = matmul(entries, other, strategy="shuffle", task_products=90)
    assert {(r.i, r.j, r.v) for r in cells.collect()} == {(i, j, 300.0) for i in range(3) for j in range(3)}
    assert cells.rdd.getNumPartitions() == 30


def test_repeats_added_up_leave_every_product_as_it_was(spark):
    inf, nan = float("inf"), float("nan")
    m = spark.createDataFrame([(k, 0, v) for k, v in enumerate([2.0, -3.0, 0.0, -0.0, inf, nan, 1e308, 1e-200])], ENTRIES)
    columns = [[1.0, 2.0, 2.0], [1.0, -1.0, 5.0], [0.0, 4.0], [inf, 1.0], [1e308, 1e308], [-0.0, -0.0], [1e300, -1e300], [nan, 1.0], [None, 3.0]]
    n = spark.createDataFrame([(0, j, v) for j, values in enumerate(columns) for v in values], ENTRIES)
    found, plain = ({(r.i, r.j): r.v for r in matmul(m, x).collect()} for x in (merge_repeats(n), n))
    assert found == pytest.approx(plain, rel=1e-12, nan_ok=True)
    assert merge_repeats(n.where("j = 0")).count() == 1

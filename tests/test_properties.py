"""Algebraic properties on seeded integer matrices (exact sums), for every strategy."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparsely.functions.entries import transpose
from sparsely.operators import skew
from sparsely.operators.product import chain, matmul, partial_products_of, sum_cells

STRATEGIES = ["broadcast", "rows", "shuffle"]


def random_matrix(spark, seed, rows, cols, nnz, hot_col=None, hot_row=None):
    rng = random.Random(seed)
    data = []
    for _ in range(nnz):
        i = hot_row if hot_row is not None and rng.random() < 0.4 else rng.randrange(-rows // 2, rows)
        j = hot_col if hot_col is not None and rng.random() < 0.4 else rng.randrange(cols)
        data.append((i, j, float(rng.randrange(-5, 6))))
    # exact repeats of one entry, a group of copies
    data += [data[0]] * 50
    return spark.createDataFrame(data, "i bigint, j bigint, v double")


def as_dict(df):
    return {(r.i, r.j): r.v for r in df.collect()}


def identity(spark, size, offset=-100):
    return spark.createDataFrame([(k, k, 1.0) for k in range(offset, size)], "i bigint, j bigint, v double")


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_identity(spark, strategy):
    a = random_matrix(spark, 1, 40, 30, 300)
    assert as_dict(matmul(a, identity(spark, 40), strategy=strategy)) == as_dict(sum_cells(a))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_associative(spark, strategy):
    a = random_matrix(spark, 2, 30, 20, 200)
    b = random_matrix(spark, 3, 20, 25, 200)
    c = random_matrix(spark, 4, 25, 15, 200)
    ab_c = matmul(matmul(a, b, strategy=strategy), c, strategy=strategy)
    a_bc = matmul(a, matmul(b, c, strategy=strategy), strategy=strategy)
    assert as_dict(ab_c) == as_dict(a_bc) == as_dict(chain(a, b, c))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_transpose_rule(spark, strategy):
    a = random_matrix(spark, 5, 30, 20, 200)
    b = random_matrix(spark, 6, 20, 25, 200)
    left = as_dict(transpose(matmul(a, b, strategy=strategy)))
    right = as_dict(matmul(transpose(b), transpose(a), strategy=strategy))
    assert left == right


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_total_from_column_and_row_sums(spark, strategy):
    a = random_matrix(spark, 7, 30, 20, 300)
    b = random_matrix(spark, 8, 20, 25, 300)
    total = matmul(a, b, strategy=strategy).agg(F.sum("v")).collect()[0][0]
    col = {r.j: r.s for r in a.groupBy("j").agg(F.sum("v").alias("s")).collect()}
    row = {r.i: r.s for r in b.groupBy("i").agg(F.sum("v").alias("s")).collect()}
    assert total == sum(col[k] * row.get(k, 0.0) for k in col)


def test_hot_inner_index_is_salted(spark):
    a = random_matrix(spark, 9, 300, 50, 3000, hot_col=3)
    b = random_matrix(spark, 10, 50, 40, 800, hot_row=3)
    hot = skew.hot_inner_indices(a, b, task_products=2000)
    assert hot and hot[0][0] == 3
    plain = as_dict(matmul(a, b, strategy="broadcast"))
    assert as_dict(matmul(a, b, strategy="shuffle", task_products=2000)) == plain
    products = partial_products_of(a, b, broadcast_entries=10, task_products=2000)
    assert products.count() == partial_products_of(a, b).count()


def test_split_factors_cover_pairs():
    for mc, nc in [(1000, 3), (3, 1000), (500, 500), (1, 1), (10**6, 10**5)]:
        a, b = skew.split_factors(mc, nc, 10_000)
        assert a * b >= mc * nc / 10_000 and a >= 1 and b >= 1


def test_hot_rows_take_the_split_path(spark):
    a = random_matrix(spark, 11, 200, 30, 4000, hot_row=7)
    b = random_matrix(spark, 12, 30, 20, 300)
    assert skew.hot_rows(a, partitions=8, total=None) == []  # small data: the floor keeps rows cold
    old = skew.MIN_HOT_ROW_ENTRIES
    skew.MIN_HOT_ROW_ENTRIES = 100
    try:
        assert 7 in skew.hot_rows(a, partitions=8)
        assert as_dict(matmul(a, b, strategy="rows")) == as_dict(matmul(a, b, strategy="broadcast"))
    finally:
        skew.MIN_HOT_ROW_ENTRIES = old


def test_partition_count_does_not_change_cells(spark):
    a = random_matrix(spark, 13, 60, 30, 500)
    b = random_matrix(spark, 14, 30, 20, 300)
    assert as_dict(matmul(a, b, strategy="rows", partitions=1)) == as_dict(matmul(a, b, strategy="rows", partitions=16))


def test_ordered_product_with_and_without_hot_rows(spark):
    from sparsely.operators.product import matmul_ordered

    a = random_matrix(spark, 15, 200, 30, 4000, hot_row=7)
    b = random_matrix(spark, 16, 30, 20, 300)
    expected = sorted(as_dict(matmul(a, b, strategy="broadcast")).items())
    rows = [((r.i, r.j), r.v) for r in matmul_ordered(a, b).collect()]
    assert rows == expected
    old = skew.MIN_HOT_ROW_ENTRIES
    skew.MIN_HOT_ROW_ENTRIES = 100
    try:
        rows = [((r.i, r.j), r.v) for r in matmul_ordered(a, b).collect()]
    finally:
        skew.MIN_HOT_ROW_ENTRIES = old
    assert rows == expected


def test_salted_join_keeps_every_pair(spark):
    from sparsely.operators.product import join_entries

    a = random_matrix(spark, 17, 300, 50, 3000, hot_col=3)
    b = random_matrix(spark, 18, 50, 40, 800, hot_row=3)
    cols = ["k", "i", "j", "mv", "nv"]
    plain = sorted(tuple(r) for r in join_entries(a, b).select(*cols).collect())
    salted = sorted(tuple(r) for r in join_entries(a, b, broadcast_entries=10, task_products=2000).select(*cols).collect())
    assert salted == plain

"""Operators without SQL: checked against brute-force Python on small made-up matrices."""

from __future__ import annotations

import math
import random

import pytest
from sparsely.operators.stats import estimate_result_cells


def test_cell_estimate_within_three_percent(spark):
    rng = random.Random(3)
    m = [(rng.randrange(3000), rng.randrange(200), 1.0) for _ in range(20000)]
    n = [(rng.randrange(200), rng.randrange(300), 1.0) for _ in range(2000)]
    by_k = {}
    for k, j, _ in n:
        by_k.setdefault(k, []).append(j)
    cells = {(i, j) for i, k, _ in m for j in by_k.get(k, [])}
    products = sum(len(by_k.get(k, [])) for _, k, _ in m)
    md = spark.createDataFrame(m, "i bigint, j bigint, v double")
    nd = spark.createDataFrame(n, "i bigint, j bigint, v double")
    row = estimate_result_cells(md, nd).collect()[0]
    assert row.products == products
    assert abs(row.cells_estimate - len(cells)) <= 0.03 * len(cells)


def brute_power(links, steps):
    nodes = sorted({a for a, _, _ in links} | {b for _, b, _ in links})
    x = {v: 1.0 for v in nodes}
    for _ in range(steps):
        y = {v: 0.0 for v in nodes}
        for i, j, w in links:
            y[i] += w * x[j]
        norm = math.sqrt(sum(t * t for t in y.values()))
        x = {v: (t / norm if norm > 0 else 0.0) for v, t in y.items()}
    return x

"""Shortest paths, masked products and price effects against plain Python."""

from __future__ import annotations

import heapq
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from sparsely.operators.masked import masked_matmul
from sparsely.operators.product import matmul
from sparsely.plans.catalog import table


def ways_to(links, target):
    """Dijkstra's algorithm over reversed links."""
    into = defaultdict(list)
    for i, j, v in links:
        if v is not None and 0 <= v < math.inf:
            into[j].append((i, v))
    found, queue = {}, [(0.0, target)]
    while queue:
        d, node = heapq.heappop(queue)
        if node not in found:
            found[node] = d
            for other, v in into[node]:
                heapq.heappush(queue, (d + v, other))
    return found


@pytest.mark.parametrize("broadcast_entries", [0, 2_000_000])
def test_masked_product(spark, broadcast_entries):
    entries = lambda rows: spark.createDataFrame(rows, "i long, j long, v double")
    m = entries([(i, k, float(i + k)) for i in range(6) for k in range(5) if (i + k) % 3] + [(0, 1, 2.0), (None, 1, 1.0)])
    n = entries([(k, j, float(k - j)) for k in range(5) for j in range(6) if (k * j) % 4 != 1])
    mask = spark.createDataFrame([(0, 0), (0, 0), (3, 4), (5, 5), (77, 1), (None, 2)], "i long, j long")
    whole = {(r.i, r.j): r.v for r in matmul(m, n).collect()}
    got = {(r.i, r.j): r.v for r in masked_matmul(m, n, mask, broadcast_entries).collect()}
    assert got == {cell: whole[cell] for cell in [(0, 0), (3, 4), (5, 5)] if cell in whole} and len(got) == 3


def least_squares(rows):
    """Effects by a dense solution of least length, which sums to 0 in each group."""
    items, nodes = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a, counts = np.zeros((len(nodes), len(nodes))), defaultdict(float)
    sums, n_item, total = np.zeros(len(nodes)), defaultdict(float), defaultdict(float)
    for item, node, value in rows:
        counts[item, node] += 1
        n_item[item] += 1
        total[item] += value
        sums[nodes.index(node)] += value
    by_item = defaultdict(list)
    for (item, node), n in counts.items():
        k = nodes.index(node)
        by_item[item].append((k, n))
        a[k, k] += n
        sums[k] -= n * total[item] / n_item[item]
    for item in items:
        for k, n in by_item[item]:
            for other, more in by_item[item]:
                a[k, other] -= n * more / n_item[item]
    return dict(zip(nodes, np.linalg.lstsq(a, sums, rcond=1e-12)[0]))

"""Sparse matrix products as DataFrame plans.

``C[i, j] = sum_k M[i, k] * N[k, j]`` over stored entries only: an inner
equi-join of M's column index with N's row index, one product per joined
pair, then a grouped sum per cell. The operators here build that plan from
built-in DataFrame operations; Catalyst and Tungsten execute it.

Three physical strategies, chosen by ``matmul``:

``broadcast``
    N is small (its entry count is checked, never assumed). M streams in its
    own partitioning, each task joins against the broadcast N, multiplies
    and pre-sums the products of its cells map-side; only those partial cell
    sums are shuffled, hashed on the cell ``(i, j)``. No input is shuffled
    and a hot row, hot index or hot group of copies in M stays spread over
    the tasks that read it.

``shuffle``
    Both sides are large. They are shuffled on the inner index, with hot
    indices split into several join keys (see ``skew``), joined by sort-merge
    join, multiplied, pre-summed map-side and summed per cell. Products that are
    too many for the session's number of tasks are dealt to more tasks.

``rows``
    N is small as above, and M is first shuffled by row: every cell is then
    complete within its task, so products are never shuffled, only M's
    entries (several times fewer rows than products). A row too large for one
    task would stall it, so ``auto`` first finds such hot rows from a sample
    of M (``skew.hot_rows``) and sends only them through ``broadcast``; the
    two disjoint sets of cells are unioned.

Summation is plain IEEE double addition starting at +0.0, so NaN
propagates, Infinity + -Infinity is NaN, a cell of -0.0 products is 0.0,
and cancelled cells are kept as 0.0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.functions.entries import stored_entries
from sparsely.operators import skew

# Largest right operand, in entries, that is broadcast to every task. At about
# 40 bytes per entry in Spark's hashed relation this is ~80 MB.
DEFAULT_BROADCAST_ENTRIES = 2_000_000


def join_entries(
    m: DataFrame,
    n: DataFrame,
    broadcast_entries: int | None = None,
    task_products: int = skew.DEFAULT_TASK_PRODUCTS,
    n_entries: int | None = None,
) -> DataFrame:
    """Pair every left entry with every right entry of the same inner index.

    Returns ``k, i, j, mv, nv``: ``k = m.j = n.i``, ``i = m.i``, ``j = n.j``.
    Inner and many-to-many; repeated entries pair separately. Both sides are
    renamed before the join, so ``join_entries(a, a)`` is unambiguous. N is
    broadcast when its entry count is within ``broadcast_entries``; otherwise
    both sides are shuffled on the inner index, hot indices split into
    several join keys.
    """
    m = stored_entries(m)
    n = stored_entries(n)
    limit = DEFAULT_BROADCAST_ENTRIES if broadcast_entries is None else broadcast_entries
    if fits_broadcast(n, limit, n_entries):
        left = m.select(F.col("j").alias("k"), "i", F.col("v").alias("mv"))
        right = F.broadcast(n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv")))
        keys = ["k"]
    else:
        hot = skew.hot_inner_indices(m, n, task_products)
        if hot:
            left, right = skew.salt_sides(m, n, hot, task_products)
            keys = ["k", "salt"]
        else:
            left = m.select(F.col("j").alias("k"), "i", F.col("v").alias("mv"))
            right = n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv"))
            keys = ["k"]
    return left.join(right, keys).select("k", "i", "j", "mv", "nv")


def partial_products(joined: DataFrame) -> DataFrame:
    """One product per joined pair, addressed to the cell ``(i, j)``; ``k`` is dropped."""
    return joined.select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))


def sum_cells(entries: DataFrame) -> DataFrame:
    """Merge repeated coordinates by adding their values: one entry per cell.

    Partial sums are formed map-side, so the shuffle carries at most one row
    per cell per task.
    """
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_ENTRIES, known: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    The rows are counted exactly, each task counting its own and only the
    counts travel; that reads the operand once, which a product of a large
    operand does anyway. (A ``limit`` before the count would funnel up to
    ``limit`` rows through one task.) ``known`` is a row count the caller
    already has (an upper bound will do), which spares the count.
    """
    if known is not None:
        return known <= limit
    return df.count() <= limit


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_product(m: DataFrame, n: DataFrame, cluster_rows: bool, partitions: int | None) -> DataFrame:
    left = m.select("i", F.col("j").alias("k"), F.col("v").alias("mv"))
    if cluster_rows:
        # explicit count, so AQE keeps the partitioning the aggregate relies on
        left = left.repartition(_partitions(m, partitions), "i")
    # the caller has checked N's entry count before choosing this plan
    right = F.broadcast(n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv")))
    products = left.join(right, "k").select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))
    return sum_cells(products)


def _row_clustered_product(m: DataFrame, n: DataFrame, partitions: int | None,
                           m_entries: int | None) -> DataFrame:
    p = _partitions(m, partitions)
    hot = skew.hot_rows(m, p, total=m_entries)
    if not hot:
        return _broadcast_product(m, n, cluster_rows=True, partitions=p)
    is_hot = F.col("i").isin(hot)
    cold = _broadcast_product(m.where(~is_hot), n, cluster_rows=True, partitions=p)
    warm = _broadcast_product(m.where(is_hot), n, cluster_rows=False, partitions=p)
    return cold.unionByName(warm)


def _shuffle_product(m: DataFrame, n: DataFrame, task_products: int) -> DataFrame:
    pairs, hot = skew.formed_pairs(m, n, task_products)
    if hot:
        left, right = skew.salt_sides(m, n, hot, task_products)
        keys = ["k", "salt"]
    else:
        left = m.select(F.col("j").alias("k"), "i", F.col("v").alias("mv"))
        right = n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv"))
        keys = ["k"]
    tasks = math.ceil(pairs / task_products)
    many = tasks > _partitions(m, None)
    if many:
        # the session's number of tasks would let each one's memory grow with the product
        left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    products = left.join(right, keys).select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))
    return sum_cells(products.repartition(tasks, "i", "j") if many else products)


def merge_repeats(n: DataFrame) -> DataFrame:
    """``n`` with the entries of one cell added up, for a product that would pair each with the same others.

    ``a * b + a * c`` is ``a * (b + c)`` but for rounding, as long as b and c have one sign and their sum
    can't overflow. So negative values, zeros and positive values are added apart, and
    values that are extreme or not finite stay as they are.
    """
    n = stored_entries(n)
    usual = (F.col("v") == 0) | F.abs("v").between(1e-100, 1e100)
    added = n.where(usual).groupBy("i", "j", F.signum("v").alias("sign")).agg(F.sum("v").alias("v"))
    return added.drop("sign").unionByName(n.where(~usual))


def matmul(
    m: DataFrame,
    n: DataFrame,
    strategy: str = "auto",
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
    task_products: int = skew.DEFAULT_TASK_PRODUCTS,
    partitions: int | None = None,
    m_entries: int | None = None,
    n_entries: int | None = None,
) -> DataFrame:
    """The sparse product ``C = M x N`` as a lazy ``(i, j, v)`` DataFrame, one row per cell.

    ``strategy`` is ``auto`` (same as ``rows``), ``broadcast``, ``rows`` or
    ``shuffle``. Whatever is asked for, an N of more than ``broadcast_entries``
    entries takes the ``shuffle`` plan. ``m_entries`` and ``n_entries``, when the caller already
    knows the entry counts (upper bounds will do), spare the counts for
    hot-row detection and the broadcast check. Rows holding a null are absent
    entries. Shapes are never compared: an index on one side only just
    contributes nothing.
    """
    m = stored_entries(m)
    n = stored_entries(n)
    if strategy not in ("auto", "rows", "broadcast", "shuffle"):
        raise ValueError(f"unknown product strategy: {strategy}")
    if strategy != "shuffle" and not fits_broadcast(n, broadcast_entries, n_entries):
        strategy = "shuffle"
    if strategy == "broadcast":
        return _broadcast_product(m, n, cluster_rows=False, partitions=partitions)
    if strategy == "shuffle":
        return _shuffle_product(m, n, task_products)
    return _row_clustered_product(m, n, partitions, m_entries)


def matmul_ordered(
    m: DataFrame,
    n: DataFrame,
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
    task_products: int = skew.DEFAULT_TASK_PRODUCTS,
    partitions: int | None = None,
    m_entries: int | None = None,
    n_entries: int | None = None,
) -> DataFrame:
    """``M x N`` with its cells in row-major order across partitions, ready to write.

    When N is within the broadcast bound and M has no hot rows, M is
    range-partitioned by row: each task then holds whole rows, in ascending
    ranges, so its joined products are summed in place and a sort within
    the task orders the result globally. Only M's entries are shuffled, once,
    and the product is formed once. Otherwise (hot rows or a large N) the
    cells come from ``matmul`` and a global sort on ``(i, j)``, which splits
    even a single huge row across tasks.
    """
    m = stored_entries(m)
    n = stored_entries(n)
    order = [F.col("i").asc(), F.col("j").asc()]
    if fits_broadcast(n, broadcast_entries, n_entries):
        p = _partitions(m, partitions)
        if not skew.hot_rows(m, p, total=m_entries):
            left = m.select("i", F.col("j").alias("k"), F.col("v").alias("mv")).repartitionByRange(p, "i")
            right = F.broadcast(n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv")))
            products = left.join(right, "k").select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))
            return sum_cells(products).sortWithinPartitions(*order)
        cells = _row_clustered_product(m, n, p, m_entries)
    else:
        cells = _shuffle_product(m, n, task_products)
    return cells.orderBy(*order)


def partial_products_of(
    m: DataFrame,
    n: DataFrame,
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
    task_products: int = skew.DEFAULT_TASK_PRODUCTS,
    n_entries: int | None = None,
) -> DataFrame:
    """Every partial product ``(i, j, m.v * n.v)`` of ``M x N``, unsummed.

    Joins like ``join_entries`` (broadcast N when its entry count allows,
    else a salted shuffle join), without the per-cell sum, so a cell repeats
    once per joined pair.
    """
    return partial_products(join_entries(m, n, broadcast_entries, task_products, n_entries))


def _row_chain(m: DataFrame, rights: list[DataFrame], partitions: int | None,
               m_entries: int | None = None) -> DataFrame:
    """``M x N1 x N2 ...`` with every ``N`` broadcast: one shuffle of M for the whole chain.

    Row ``i`` of every intermediate product depends only on row ``i`` of M, so
    once M is partitioned by row, each further join and per-cell sum keeps
    that partitioning and nothing more is shuffled. Hot rows of M take the
    map-side pre-summed path at every step.
    """
    p = _partitions(m, partitions)
    hot = skew.hot_rows(m, p, total=m_entries)

    def run(rows: DataFrame, clustered: bool) -> DataFrame:
        cur = rows
        for step, n in enumerate(rights):
            left = cur.select("i", F.col("j").alias("k"), F.col("v").alias("mv"))
            if step == 0:
                left = left.repartition(p, "i") if clustered else left
            right = F.broadcast(n.select(F.col("i").alias("k"), "j", F.col("v").alias("nv")))
            cur = sum_cells(left.join(right, "k").select("i", "j", (F.col("mv") * F.col("nv")).alias("v")))
        return cur

    if not hot:
        return run(m, True)
    is_hot = F.col("i").isin(hot)
    return run(m.where(~is_hot), True).unionByName(run(m.where(is_hot), False))


def chain(*matrices: DataFrame, **options) -> DataFrame:
    """The product of several matrices, left to right: ``((A x B) x C) ...``.

    When every operand after the first fits the broadcast bound, the chain is
    one plan with a single shuffle of the first operand (``_row_chain``).
    Otherwise each intermediate product is checkpointed to the shared
    checkpoint folder, which computes it once, cuts its lineage and gives the
    next product exact sizes to plan with.
    """
    from sparsely.storage import checkpoint_root

    if len(matrices) < 2:
        raise ValueError("a chain needs at least two matrices")
    first = stored_entries(matrices[0])
    # an operand used twice (A x N x N) is filtered, and later counted, once
    distinct = {id(x): stored_entries(x) for x in matrices[1:]}
    rights = [distinct[id(x)] for x in matrices[1:]]
    # M's entry count describes the first operand only
    m_entries = options.pop("m_entries", None)
    limit = options.get("broadcast_entries", DEFAULT_BROADCAST_ENTRIES)
    if options.get("strategy", "auto") in ("auto", "rows") and all(
            fits_broadcast(n, limit) for n in distinct.values()):
        return _row_chain(first, rights, options.get("partitions"), m_entries)
    out = first
    for pos, nxt in enumerate(rights):
        out = matmul(out, nxt, **options, m_entries=m_entries if pos == 0 else None)
        if pos < len(rights) - 1:
            checkpoint_root(out.sparkSession)
            out = out.checkpoint()
    return out


def gram(m: DataFrame, **options) -> DataFrame:
    """``M^T x M``: pairs column indices that share a row, weighted by the product of values."""
    from sparsely.functions.entries import transpose

    return matmul(transpose(stored_entries(m)), m, **options)

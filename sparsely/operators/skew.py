"""Finding hot inner indices and splitting them for a shuffled join.

A product pairs every left entry of inner index ``k`` with every right entry
of ``k``, so one index can form far more partial products than a task should
hold, even when its input is only a few megabytes (below AQE's skew
threshold, which looks at bytes, not at the pairs they form).

``hot_inner_indices`` counts entries per index on both sides; the counts are
aggregated map-side, and only the indices whose pair count exceeds both the
per-task target and a small share of one task's fair part of all such pairs
come back to the driver. At most ``HOT_PER_PARTITION`` indices a partition can
exceed that share, so the list is bounded without leaving any of them out.

``salt_sides`` then splits each hot index ``k`` into ``a_k * b_k`` join
keys: left entries are spread over ``a_k`` buckets by a hash of their content
and each right entry is copied to all of them, and symmetrically for
``b_k``. ``a_k`` and ``b_k`` are chosen to keep copies few: an index with a
handful of right entries gets ``b_k = 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.storage import checkpoint_root

DEFAULT_TASK_PRODUCTS = 4_000_000
# An index or node is hot when it holds more than this part of a task's fair share.
HOT_PER_PARTITION = 16
# A row is never called hot below this many entries, whatever the task count.
MIN_HOT_ROW_ENTRIES = 10_000
# Expected sample hits of a row right at the hot limit.
SAMPLE_HITS = 400


def hot_rows(m: DataFrame, partitions: int, total: int | None = None, share: float = 0.5,
             seed: int = 17) -> list[int]:
    """Row indices of M holding more than ``share`` of one task's fair part of the entries.

    Found from a Bernoulli sample sized so that a row at the limit shows about
    ``SAMPLE_HITS`` times; only the rows whose sample count reaches half of
    that are returned, a few for each partition at most. The sample only
    steers the plan: a missed row is still multiplied exactly, just less evenly.
    """
    if total is None:
        total = m.count()
    limit_rows = max(MIN_HOT_ROW_ENTRIES, share * total / max(partitions, 1))
    if total <= limit_rows:
        return []
    fraction = min(1.0, SAMPLE_HITS / limit_rows)
    rows = (
        m.select("i")
        .sample(fraction=fraction, seed=seed)
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= 0.5 * fraction * limit_rows)
        .collect()
    )
    return [int(r["i"]) for r in rows]


def fanout_by_index(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per inner index ``k``: left entries, right entries and the products they form.

    Indices on one side only have 0 on the other. Both counts are aggregated
    before the join, so the join is over one row per index.
    """
    mk = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("m_entries"))
    nk = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("n_entries"))
    return (
        mk.join(nk, "k", "full_outer")
        .select(
            "k",
            F.coalesce("m_entries", F.lit(0)).alias("m_entries"),
            F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        )
        .withColumn("products", F.col("m_entries") * F.col("n_entries"))
    )


def formed_pairs(m: DataFrame, n: DataFrame, task_products: int = DEFAULT_TASK_PRODUCTS) -> tuple[float, list[tuple[int, int, int]]]:
    """How many pairs ``m`` and ``n`` form in all, and the hot inner indices ``[(k, m_entries, n_entries)]``."""
    spark = m.sparkSession
    checkpoint_root(spark)
    mk = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("mc"))
    nk = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("nc"))
    pairs = F.col("mc") * F.col("nc")
    # all indices that a task can hold share one row, whose k is null
    large = mk.join(nk, "k").groupBy(F.when(pairs > task_products, F.col("k")).alias("k"))
    large = large.agg(F.sum("mc").alias("mc"), F.sum("nc").alias("nc"), F.sum(pairs.cast("double")).alias("pairs")).checkpoint()
    of_all, of_large = large.agg(F.sum("pairs"), F.sum(F.when(F.col("k").isNotNull(), F.col("pairs")))).first()
    share = (of_large or 0.0) / (HOT_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = large.where(F.col("k").isNotNull() & (F.col("pairs") > max(task_products, share))).collect()
    return of_all or 0.0, [(int(r["k"]), int(r["mc"]), int(r["nc"])) for r in rows]


def hot_inner_indices(m: DataFrame, n: DataFrame, task_products: int = DEFAULT_TASK_PRODUCTS) -> list[tuple[int, int, int]]:
    """Inner indices forming more pairs than a task should: ``[(k, m_entries, n_entries)]``."""
    return formed_pairs(m, n, task_products)[1]


def split_factors(m_count: int, n_count: int, task_products: int) -> tuple[int, int]:
    """Buckets ``(a, b)`` for a hot index: left split ``a`` ways, right split ``b`` ways.

    ``a * b`` covers the pairs at ``task_products`` per task; the split of the
    larger side is favoured so the smaller side is the one copied.
    """
    s = max(1, math.ceil(m_count * n_count / task_products))
    a = max(1, min(s, round(math.sqrt(s * m_count / max(n_count, 1)))))
    b = max(1, math.ceil(s / a))
    return a, b


def salt_sides(m: DataFrame, n: DataFrame, hot: list[tuple[int, int, int]],
               task_products: int = DEFAULT_TASK_PRODUCTS) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join column to both sides so hot indices spread over many tasks.

    Returns ``(m, n)`` with columns ``k, salt`` plus the payload; join them on
    ``(k, salt)``. Non-hot indices keep salt 0 and are not copied.
    """
    spark = m.sparkSession
    factors = [(k, *split_factors(mc, nc, task_products)) for k, mc, nc in hot]
    table = spark.createDataFrame(factors, "k bigint, a int, b int")
    # a few rows for each partition at most
    table = F.broadcast(table)
    ml = m.join(table, m["j"] == table["k"], "left").select(
        m["j"].alias("k"), m["i"], m["v"].alias("mv"),
        F.coalesce(table["a"], F.lit(1)).alias("a"), F.coalesce(table["b"], F.lit(1)).alias("b"),
    )
    # left entry: one bucket in [0, a), copied to every b-bucket; the partition id spreads
    # equal entries, and stays the same when a task is run again
    ml = ml.select(
        "k", "i", "mv", "b",
        F.pmod(F.xxhash64("i", "mv", F.spark_partition_id()), F.col("a")).alias("bucket"),
        F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("copy"),
    ).select("k", "i", "mv", (F.col("bucket") * F.col("b") + F.col("copy")).alias("salt"))
    nr = n.join(table, n["i"] == table["k"], "left").select(
        n["i"].alias("k"), n["j"], n["v"].alias("nv"),
        F.coalesce(table["a"], F.lit(1)).alias("a"), F.coalesce(table["b"], F.lit(1)).alias("b"),
    )
    # right entry: one bucket in [0, b) by its content, copied to every a-bucket
    nr = nr.select(
        "k", "j", "nv", "b",
        F.pmod(F.xxhash64("j", "nv", F.spark_partition_id()), F.col("b")).alias("bucket"),
        F.explode(F.sequence(F.lit(0), F.col("a") - 1)).alias("copy"),
    ).select("k", "j", "nv", (F.col("copy") * F.col("b") + F.col("bucket")).alias("salt"))
    return ml, nr

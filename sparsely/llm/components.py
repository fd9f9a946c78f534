"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``edges(a, b)``.

    ``root`` is the smallest node of the component. Each pass ties every node's
    neighbours to its smallest neighbour, larger neighbours first; the number of
    passes grows with the logarithm of the longest path. Minima are combined before
    the shuffle, so a node with very many edges costs no more than its edges.
    An edge with a null end, or from a node to itself, ties nothing.
    """
    e = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    e = staged(e.where("a is not null and b is not null and a <> b").distinct(), "edges")
    before = None
    while True:
        both = e.union(e.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        e = staged(down.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
        now = e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).union(e.select("b", "b").distinct())

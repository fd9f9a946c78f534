"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree for each value of a column, such as the source. The
trees' roots, in order, are the leaves of a last tree, whose root stands for the whole
dataset. A row's proof is the digests beside its path to that root: whoever holds the
row and the proof can recompute the root, and finds out if anything was changed.

Every level is built by joins of the level below with itself. The first node of a run
looks up its siblings by their places, which follow from its own (the last bit flipped in a
binary tree, the run's other slots otherwise), and states the parent. Levels are stored,
so a lost executor costs a reread. Proofs are handed down from the roots: each level is
joined once with the one above, and a node finds its siblings among its parent's children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import small, staged

#: Nodes up to which a level is broadcast. With their proofs that is some 30 MB.
BROADCAST_NODES = 20_000

DIGEST_BYTES = 32
PATH = "array<struct<before: binary, after: binary>>"


def digest(*parts: F.Column) -> F.Column:
    """SHA-256 of the parts' texts one after the other, in lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: F.Column) -> F.Column:
    """Digest of a row's values, each with its length, so that none can run into the next; null is ``-``."""
    text = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves(tree, key, digest, ...)`` with ``place`` (from 0) and ``size`` in their tree.

    Leaves are cut into ranges by tree and key, and numbered within each; a table of the
    ranges' counts gives where each starts. So even a single tree is numbered by many tasks.
    """
    order = ["tree", "key", "digest", "tie"]
    leaves = staged(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    cut = leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie", "key")
    cut = staged(cut.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ranges")
    counts = cut.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    start = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")
    counts = staged(counts.select("tree", "range", start.alias("start"), F.sum("n").over(tree).alias("size")), "starts")
    return cut.join(small(counts), ["tree", "range"]).withColumn("place", F.col("at") + F.col("start")).drop("range", "at", "start")


def _parents(nodes: DataFrame, arity: int, few: bool) -> DataFrame:
    """The next level up, with the joined digests of each node's children."""
    place, slot = F.col("place"), F.col("place") % arity
    found = nodes.where((F.col("size") > 1) & (slot == 0)).select("tree", "place", "size", "digest")
    for shift in range(1, arity):
        sibling = place.bitwiseXOR(1) if arity == 2 else place + shift
        other = nodes.where(slot == shift).select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
        found = found.withColumn("sibling", sibling).join(F.broadcast(other) if few else other, ["tree", "sibling"], "left").drop("sibling")
    children = F.concat("digest", *(F.coalesce(f"digest_{shift}", F.lit("")) for shift in range(1, arity)))
    size, place = F.ceil(F.col("size") / arity).alias("size"), F.floor(place / arity).alias("place")
    return found.select("tree", place, size, digest(children).alias("digest"), F.unhex(children).alias("children"))


def _levels(nodes: DataFrame, arity: int) -> list[tuple[DataFrame, bool]]:
    """Every level from the leaves up, and whether it is small; a tree ends at the level where its size is 1."""
    rows, trees, most = nodes.agg(F.count("*"), F.count_distinct("tree"), F.max("size")).first()
    levels = [(nodes, rows <= BROADCAST_NODES)]
    while (most or 0) > 1:
        nodes = staged(_parents(nodes, arity, levels[-1][1]), "level")
        rows, most = rows // arity + trees, -(-most // arity)
        levels.append((nodes, rows <= BROADCAST_NODES))
    return levels


def _with_paths(levels: list[tuple[DataFrame, bool]], arity: int) -> DataFrame:
    """The leaves with ``path``: what stands before and after each node on the way up to their tree's root."""
    above, few_above = None, False
    for level, few in reversed(levels):
        path = F.array().cast(PATH)
        if above is not None:
            above = above.select("tree", F.col("place").alias("parent"), F.col("children").alias("run"), F.col("path").alias("above"))
            level = level.withColumn("parent", F.when(F.col("size") > 1, F.floor(F.col("place") / arity)))
            level = level.join(F.broadcast(above) if few_above else above, ["tree", "parent"], "left").drop("parent")
            start = (F.col("place") % arity * DIGEST_BYTES).cast("int")
            before, after = F.substring("run", F.lit(1), start), F.substring("run", start + DIGEST_BYTES + 1, F.lit(arity * DIGEST_BYTES))
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            path = F.when(F.col("size") > 1, F.concat(step, "above")).otherwise(path)
        above, few_above = level.withColumn("path", path).drop("run", "above"), few
    return above


def _roots(levels: list[tuple[DataFrame, bool]]) -> DataFrame:
    roots = [level.where("size = 1").select("tree", "digest") for level, _ in levels]
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return found


def manifest(rows: DataFrame, tree: str, key: str, leaf: str, arity: int = 3) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's tree), ``root`` (of all trees) and ``path``.

    ``leaf`` names the column of row digests, ``tree`` that of the trees' names, ``key`` the one
    that orders a tree's leaves. While a level has several nodes, each run of ``arity``
    becomes the digest of its digests; the last run can be shorter. Trees are ordered by name.
    A null tree or key is a value of its own and comes first. Rows of one key are ordered by
    digest, and equal rows each keep a leaf. ``rows`` should be slim: it is shuffled.
    Columns called subroot, root or path are replaced. An empty table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "path")
    # The mark before a name puts null, which has another, first.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*(rows[c] for c in rows.columns if c != leaf)).alias("row"))
    levels = _levels(_numbered(leaves), arity)
    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("name"))
    tops = _levels(_numbered(subroots), arity)
    root = _roots(tops).first()
    tops = staged(_with_paths(tops, arity).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top")), "subroots")
    found = _with_paths(levels, arity).join(small(tops, BROADCAST_NODES), "tree")
    columns = [F.col("digest").alias(c) if c == leaf else F.col("row")[c].alias(c) for c in rows.columns]
    return found.select(*columns, "subroot", F.lit(root and root.digest).alias("root"), F.concat("path", "top").alias("path"))


def _text(digests: F.Column) -> F.Column:
    return F.lower(F.hex(digests))


def folded(leaf: F.Column, path: F.Column) -> F.Column:
    """The root that follows from a leaf and its path; another than the manifest's if either was changed."""
    return F.aggregate(path, leaf, lambda node, beside: digest(_text(beside.before), node, _text(beside.after)))


def proof_digest(path: F.Column) -> F.Column:
    """Digest of all digests on a path, from the leaf's siblings up."""
    return digest(F.array_join(F.transform(path, lambda beside: _text(F.concat(beside.before, beside.after))), ""))

"""Products of which only some cells are wanted, and what they say about networks.

``M x N`` under a mask forms no pair outside the mask: its cells first meet M's
entries of their row, and each of these then looks up the one entry of N that would
complete the pair. Work follows the mask, however many cells the whole product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.functions.entries import stored_entries
from sparsely.operators.product import DEFAULT_BROADCAST_ENTRIES, fits_broadcast, sum_cells
from sparsely.storage import checkpoint_root


def masked_pairs(m: DataFrame, n: DataFrame, mask: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> DataFrame:
    """``i, k, j, mv, nv`` for each pair of entries that adds to a cell ``(i, j)`` of ``mask``."""
    cells = mask.select("i", "j").dropna().distinct()
    left = stored_entries(m).select("i", F.col("j").alias("k"), F.col("v").alias("mv"))
    right = stored_entries(n).select(F.col("i").alias("k"), "j", F.col("v").alias("nv"))
    right = F.broadcast(right) if fits_broadcast(right, broadcast_entries) else right
    return cells.join(left, "i").join(right, ["k", "j"]).select("i", "k", "j", "mv", "nv")


def masked_matmul(m: DataFrame, n: DataFrame, mask: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> DataFrame:
    """The cells of ``M x N`` that are also in ``mask(i, j)``; repeated cells of the mask count once."""
    pairs = masked_pairs(m, n, mask, broadcast_entries)
    return sum_cells(pairs.select("i", "j", (F.col("mv") * F.col("nv")).alias("v")))


def clustering(links: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES) -> DataFrame:
    """``node, neighbours, triangles, clustering`` for every node of ``links(i, j, ...)``.

    Nodes are neighbours if any link joins them, either way; links to oneself don't count.
    ``clustering`` is the share of a node's pairs of neighbours that are neighbours themselves,
    0.0 with fewer than two. Each edge points to its end with more neighbours. No node then has more
    outgoing edges than the root of twice all edges, so hubs don't form their many pairs.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("i", "j").dropna()
    edges = links.where("i <> j").select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b")).distinct().checkpoint()
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    side = lambda end: degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"order_{end}"))
    ordered = edges.join(side("a"), "a").join(side("b"), "b")
    up = F.col("order_a") < F.col("order_b")
    out = ordered.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("i"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("j"), F.lit(1.0).alias("v"))
    out = out.checkpoint()
    # i -> k -> j and i -> j: each triangle is found once, from its least connected node
    corners = masked_pairs(out, out, out, broadcast_entries).select(F.explode(F.array("i", "k", "j")).alias("node"))
    triangles = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    nodes = links.select(F.explode(F.array("i", "j")).alias("node")).distinct()
    found = nodes.join(degrees, "node", "left").join(triangles, "node", "left").na.fill(0)
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select("node", "neighbours", "triangles", F.when(pairs > 0, F.col("triangles") / pairs).otherwise(0.0).alias("clustering"))

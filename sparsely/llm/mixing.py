"""Mixing text sources to target weights, by Pareto order sampling.

Every source gets a target in words. Within a source, documents get an expected
number of copies: longer texts somewhat more, none above a limit. The whole part
of that number is allotted for certain. The rest is an inclusion probability p,
and documents are ranked by ``(u / (1 - u)) / (p / (1 - p))`` with a random u: the
lowest ranks, up to the source's remaining words, form a sample of fixed size
with unequal probabilities.

Sums travel between tasks, documents don't: a source of any size is cut at a rank
that is found from sums over slices of ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import beside, fraction, small, staged, word_count

#: Slices of equal width into which the ranks of a source are summed.
SLICES = 1 << 14


def _shared(rows: DataFrame, groups: list[str], amount: str, weight: str, most: str, out: str) -> DataFrame:
    """Share ``amount`` of each group by weight, with no row above its ``most``.

    Rows reach their limit in order of most / weight. For each row, take the rows before
    it as full and share the rest by weight: the highest such level is the one that
    uses up the amount.
    """
    by = [F.col(g) for g in groups] or [F.lit(0)]
    order = Window.partitionBy(*by).orderBy(F.col(most) / F.col(weight), F.col(weight))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(amount) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum(weight).over(onward)
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.max("level").over(Window.partitionBy(*by)))
    return rows.withColumn(out, F.least(F.col("level") * F.col(weight), F.col(most))).drop("level")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    Sources in order of code points, null last, take the weights in turn, repeating.
    Targets add up to ``share`` times all words, but none exceeds ``most`` times its
    source's; what a source can't take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (turn + 1).cast("int")))
    sources = sources.withColumn("total", F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy(F.lit(0))))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(most)))
    return _shared(sources, [], "total", "weight", "most", "target").select("source", "source_size", "target")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each row.

    Takes the options of ``repeated``. Other columns stay as they are, except that columns with the
    new names are replaced.
    """
    new = ["size", "source_size", "target", "copies"]
    return _taken(docs, **options).select(*(F.col("row")[c].alias(c) for c in docs.drop(*new).columns), *new)


def repeated(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs(doc_id, source, text)`` as often as it is taken, with all its columns.

    ``weights`` go to the sources in turn, ``share`` is the size of the mix relative to all words,
    ``most`` the most copies of a document. ``length_power`` sets how much longer texts are
    preferred: a text of twice the words gets ``2 ** length_power`` times the copies, 0
    treats all alike. A null or blank text has size 0 and no copies. Reruns with the same
    ``seed`` give the same mix. Equal rows are drawn one by one. An empty table stays empty.
    """
    rows = _taken(docs, **options).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _numbered(rows: DataFrame, again: DataFrame) -> DataFrame:
    """``rows`` with ``number``: from 1 among the rows of each key in ``again``, null for other keys.

    Rows are counted within the tasks that read them, and only these counts are added up, so a
    key may have any number of rows.
    """
    again = small(again.select(F.col("key").alias("_key")))
    alone = rows.join(again, F.col("key") == F.col("_key"), "left_anti").withColumn("number", F.lit(None).cast("long"))
    # Written once, so that each row keeps its place.
    several = rows.join(again, F.col("key") == F.col("_key"), "left_semi").withColumn("at", F.monotonically_increasing_id())
    several = staged(several.withColumn("part", F.shiftright("at", 20)), "repeated_rows")
    parts = several.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    before = (F.sum("n").over(Window.partitionBy("key").orderBy("part")) - F.col("n")).alias("before")
    places = several.select("key", "part", "at", F.row_number().over(Window.partitionBy("key", "part").orderBy("at")).alias("place"))
    places = places.join(parts.select("key", "part", before), ["key", "part"]).select("at", (F.col("before") + F.col("place")).alias("number"))
    several = several.join(small(staged(places, "places")), "at")
    return alone.unionByName(staged(several.select(*alone.columns), "numbered_rows"))


def _taken(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,),
    share: float = 1.0,
    most: int = 2,
    length_power: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """``row, size, source_size, target, copies``, where ``row`` holds the columns of ``docs``."""
    key = F.xxhash64("doc_id", "source", "text").alias("key")
    text_crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc")
    docs = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"), text_crc, key)
    docs = docs.withColumn("number", F.lit(None).cast("long"))
    draw = fraction("doc_id", "text_crc", "number", seed=seed).alias("draw")  # a null number changes nothing
    slim = staged(docs.select("source", "size", draw, "key"), "sizes")
    again = staged(slim.where("size > 0").groupBy("key").count().where("count > 1"), "repeated_keys")
    if not again.isEmpty():
        docs = _numbered(docs.drop("number"), again)
        slim = staged(docs.select("source", "size", draw, "key"), "sizes")
    targets = staged(source_targets(slim, weights, share, most), "targets")

    # Texts of one doubling of length are one class, with one expected number of copies.
    length = F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")
    classes = slim.where("size > 0").groupBy("source", length.alias("length")).agg(F.sum("size").cast("double").alias("words"))
    classes = beside(classes, targets, "source")
    classes = classes.withColumn("weight", F.col("words") * F.pow(F.lit(2.0), F.col("length") * F.lit(float(length_power))))
    classes = classes.withColumn("most", F.col("words") * F.lit(float(most)))
    classes = _shared(classes, ["source"], "target", "weight", "most", "given").withColumn("expected", F.round(F.col("given") / F.col("words"), 9))
    classes = classes.withColumn("certain", F.floor("expected")).withColumn("p", F.col("expected") - F.col("certain"))
    left = F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source"))
    classes = staged(classes.select("source", "length", "certain", "p", left.alias("remaining"), "source_size", "target"), "classes")

    def ranked(rows: DataFrame) -> DataFrame:
        """Rows with their class and their rank, a number in [0, 1]; rows that can't be drawn have none."""
        rows = rows.withColumn("length", length)
        c = classes.select(F.col("source").alias("c_source"), F.col("length").alias("c_length"), "certain", "p", "remaining")
        rows = rows.join(small(c), F.col("source").eqNullSafe(F.col("c_source")) & (F.col("length") == F.col("c_length")) & (F.col("size") > 0), "left")
        odds = (F.col("draw") / (1 - F.col("draw"))) * ((1 - F.col("p")) / F.col("p"))
        return rows.withColumn("rank", F.when(F.col("p") > 0, odds / (1 + odds))).drop("c_source", "c_length", "length")

    cuts = staged(_cuts(staged(ranked(slim).where("rank is not null"), "ranked")), "cuts")
    rows = ranked(docs.select("row", "source", "size", draw))
    rows = beside(rows, cuts, "source")
    drawn = (F.col("rank") <= F.col("cut")) | ((F.col("rank") == F.col("last")) & F.col("last").isNotNull())
    copies = F.coalesce("certain", F.lit(0)) + F.when(drawn, 1).otherwise(0)
    rows = beside(rows.withColumn("copies", copies.cast("int")), targets, "source")
    return rows.select("row", "size", "source_size", "target", "copies")


def _cuts(ranked: DataFrame) -> DataFrame:
    """``source, cut, last``: ranks up to ``cut`` fit the source's remaining words.

    ``last`` is the rank of one more document, that whose size comes nearest to the
    words still missing, or null if the sum is nearer without it.
    """
    part = F.floor(F.col("rank") * SLICES)
    parts = ranked.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"), F.first("remaining").alias("remaining"))
    order = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("upto", F.sum("words").over(order))
    # The slice in which the remaining words run out; if they never do, all fit.
    split = parts.where("upto > remaining").groupBy("source").agg(F.min_by(F.struct("part", (F.col("upto") - F.col("words")).alias("before")), "part").alias("s"))
    rows = beside(ranked, staged(split.select("source", "s.part", "s.before"), "split"), "source")
    edge = rows.where(part == F.col("part"))
    edge = edge.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    inside = edge.where("upto <= remaining").groupBy("source").agg(F.max("rank").alias("edge"))
    rows = beside(rows, staged(inside, "inside"), "source")
    cut = F.when(F.col("part").isNull(), F.lit(2.0)).otherwise(F.coalesce("edge", F.col("part") / F.lit(SLICES) - F.lit(1e-15)))
    rows = staged(rows.select("source", "rank", "size", "remaining", cut.alias("cut")), "cut_ranks")
    inside = F.sum(F.when(F.col("rank") <= F.col("cut"), F.col("size")).otherwise(0))
    taken = rows.groupBy("source").agg(F.first("cut").alias("cut"), (F.first("remaining") - inside).alias("missing"))
    taken = staged(taken, "taken")
    rest = beside(rows.where("rank > cut"), taken.select("source", "missing"), "source").where("abs(missing - size) < missing")
    nearest = F.struct(F.abs(F.col("missing") - F.col("size")), "rank")
    rest = staged(rest.groupBy("source").agg(F.min_by("rank", nearest).alias("last")), "last")
    return beside(taken, rest, "source").select("source", "cut", "last")

"""Set similarity join of documents on word n-grams, by set relations.

Two documents are linked when the Jaccard similarity of their sets of distinct
word n-grams reaches a threshold. Every link is found, and none is guessed.
Two relations between sets save most of the work:

* **Skipping by position.** A set is kept in one global order, that of its
  n-grams' hashes, and the order is cut into more blocks of positions than two
  linked sets can differ in. Some block is then equal in both. An index list
  holds the sets with one content of one block, so a set skips every list but
  its own few.
* **Answers from a similar set.** Sets that met in a list form a group. The
  group's most typical set is compared with each of the others once; only
  the difference is kept. Two members' overlap follows from their two
  differences, so members linked to the typical set need no further look, and
  the others are searched for among the differences by a prefix index. Sets
  far from the typical one are compared with the most typical among
  themselves, and so on, so that every large family has its own.

Work grows with the number of documents in a group, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.components import components
from sparsely.llm.tables import map_batches, row_key, scratch, small, staged
from sparsely.llm.tokens import SPACED, U, mix, shingles, signed, tokens, whole


#: A group is searched for another large family while more sets than this are left and the last family was larger.
FEW = 16


def word_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's set: sorted hashes of its distinct runs of ``words`` words."""
    for _, hashes, at in tokens(texts, SPACED):
        runs = shingles(hashes, words)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                yield whole(hashes[a:b]) if b > a else runs[:0]


def set_name(items: np.ndarray) -> np.ndarray:
    """One number for a whole set."""
    return mix(mix(items).sum(dtype=U, keepdims=True) + U(len(items)))


class Lists:
    """The index lists that a set belongs to, for a threshold in whole percent."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        lows = [1]
        while lows[-1] < largest:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows)

    def of(self, items: np.ndarray) -> np.ndarray:
        """Names of the lists of one set.

        Sizes fall into ranges such that linked sets are in one range or in
        neighbouring ones; a set goes to the lists of its own and of the next.
        With d differences at most, d + e blocks leave e of them equal. Each set
        then omits its e - 1 emptiest blocks, which unlike sets share by chance:
        the fullest of the equal blocks is in neither set's omissions.
        """
        home = int(np.searchsorted(self.lows, len(items), "right")) - 1
        return np.concatenate([self._within(items, home), self._within(items, home + 1)])

    def _within(self, items: np.ndarray, sizes: int) -> np.ndarray:
        most = 2 * (int(self.lows[sizes + 1]) - 1)
        differences = (100 - self.percent) * most // (100 + self.percent)
        spare = 3 + differences // 4 if differences else 1
        blocks = differences + spare
        block = ((items >> U(32)) * U(blocks)) >> U(32)
        edges = np.searchsorted(block, np.arange(blocks + 1, dtype=U))
        sums = np.concatenate([np.zeros(1, U), np.cumsum(mix(items + U(1)))])
        fullest = np.argsort(np.diff(edges), kind="stable")[spare - 1 :]
        content = sums[edges[fullest + 1]] - sums[edges[fullest]]
        return mix(content ^ mix(fullest.astype(U) + (U(sizes) << U(40))))


def _name_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(signed(set_name(s))[0]) if len(s) else None) for s in word_sets(batch.column(1), words)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())], ["doc_id", "key", "n_shingles", "name"])

    return run


def _list_sets(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, seen = Lists(percent), set()  # copies within a task are listed once
        for batch in batches:
            names, members = [], []
            for items in word_sets(batch.column(0), words):
                if len(items) and (name := int(signed(set_name(items))[0])) not in seen:
                    seen.add(name)
                    names.append(lists.of(items))
                    members.append((name, len(names[-1])))
                if sum(map(len, names[-1:])) and len(names) >= 2000:
                    yield _listed(names, members)
                    names, members = [], []
            if names:
                yield _listed(names, members)

    return run


def _listed(names: list, members: list) -> pa.RecordBatch:
    name, n = np.array([m for m, _ in members], np.int64), [n for _, n in members]
    return pa.record_batch([pa.array(signed(np.concatenate(names))), pa.array(np.repeat(name, n))], ["list", "name"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of (list, name): every member of a list of several, with the list's first and length.

    The length is that within a batch. Only the first member of the current list is kept between batches.
    """
    last_list = last_first = None
    told = False
    for batch in batches:
        lists, names = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(lists):
            continue
        if last_list is not None and lists[0] == last_list:
            lists, names = np.append(last_list, lists), np.append(last_first, names)
        else:
            told = False
        new = np.ones(len(lists), bool)
        new[1:] = (lists[1:] != lists[:-1]) | (names[1:] != names[:-1])
        lists, names = lists[new], names[new]
        starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        length = np.diff(np.append(starts, len(lists)))
        first, several = np.repeat(names[starts], length), np.repeat(length > 1, length)
        last_list, last_first = lists[-1], first[-1]
        if told:
            several[0] = False
        told = bool(length[-1] > 1 or (told and len(starts) == 1))
        yield pa.record_batch([pa.array(names[several]), pa.array(first[several]), pa.array(np.repeat(length, length)[several])], ["a", "b", "members"])


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(word_sets(batch.column(2), words))
            # Where rows repeat a doc_id, only the text that the name stands for counts.
            same = [len(s) > 0 and int(signed(set_name(s))[0]) == name for s, name in zip(sets, batch.column(0).to_pylist())]
            batch, sets = batch.filter(pa.array(same, pa.bool_())), [signed(s) for s, kept in zip(sets, same) if kept]
            at = np.cumsum([0, *map(len, sets)])
            items = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
            yield pa.record_batch([batch.column(0), batch.column(1), items], ["name", "grp", "items"])

    return run


def ngram_links(docs: DataFrame, words: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """``(sets, links)`` of ``docs(doc_id, text)``.

    ``sets`` has a row for each document: doc_id, key (hash of doc_id and text), n_shingles (size of its set) and
    name (equal for equal sets; null if the text has no words). ``links(a, b)``
    ties names: two sets are connected by links exactly when a chain of pairs
    with ``100 * |A & B| >= percent * |A | B|`` joins them. Pairs whose members are
    both linked to one typical set are not listed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = staged(map_batches(docs.select("doc_id", "text", row_key().alias("key")), _name_sets(words), "doc_id long, key long, n_shingles long, name long"), "sets")
    with scratch(docs.sparkSession) as kept:
        apart = _compared(docs, sets, words, percent)
        direct = apart.where("linked and name <> centre").select(F.col("name").alias("a"), F.col("centre").alias("b"))
        return sets, kept(direct.union(_links_by_difference(apart, percent)), "links")


def _compared(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``_differences`` of all sets that share an index list with another one."""
    with scratch(docs.sparkSession) as kept:
        listed = map_batches(docs.select("text"), _list_sets(words, percent), "list long, name long")
        met = map_batches(listed.repartition("list").sortWithinPartitions("list", "name"), _meet, "a long, b long, members long")
        met = staged(met.groupBy("a", "b").agg(F.sum("members").alias("members")), "met")

        groups = components(met.select("a", "b"))
        # One document stands for all with the same set.
        chosen = sets.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
        chosen = staged(groups.join(chosen, groups.node == chosen.name).select("name", F.col("root").alias("grp"), "doc_id", "size"), "chosen")
        # Typical is the set that meets others most often for its size.
        meetings = met.groupBy(F.col("a").alias("name")).agg(F.sum("members").alias("members"))
        chosen = chosen.join(meetings, "name").select("name", "doc_id", F.struct("grp", (F.col("members") / F.col("size")).alias("likes")).alias("grp"))
        full = docs.join(small(staged(chosen, "members")), "doc_id").select("name", "grp", "text")
        full = map_batches(full, _full_sets(words), "name long, grp struct<grp: long, likes: double>, items array<long>").select("name", "grp.*", "items")
        full = staged(full, "full_sets")
        if full.count() > full.select("name").distinct().count():
            full = staged(full.dropDuplicates(["name"]), "full_sets")
        return kept(_differences(full, percent), "differences")


def _differences(full: DataFrame, percent: int) -> DataFrame:
    """Each set's difference from the typical set of its group, and whether the set ``seeks`` further links.

    A set is far if its difference from the typical one is larger than itself, and too large for
    links to any set linked to the typical one. All sets not
    linked to the typical one stay in a group with the far ones, whose most typical set is
    next. What is left without a large family meets through the empty set: there, only
    sets that were always far seek, since the others have been compared near a typical set.
    """
    p, q = 100 - percent, 100 + percent
    sizes = F.col("n") + F.col("n_centre")
    unlike = F.concat(F.array_except("items", "c"), F.array_except("c", "items"))
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    found, left, turn = [], full.withColumn("fresh", F.lit(True)), 0
    while True:
        typical = left.where("fresh").groupBy("grp").agg(F.max_by("name", F.struct("likes", "name")).alias("typical")).select("typical")
        centre = left.join(small(staged(typical, "typical")), F.col("name") == F.col("typical")).select("grp", F.col("name").alias("centre"), F.col("items").alias("c"))
        sized = left.join(centre, "grp").withColumn("n", F.size("items")).withColumn("n_centre", F.size("c"))
        sized = sized.withColumn("d", F.col("n") + F.col("n_centre") - 2 * F.size(F.array_intersect("items", "c")))
        sized = sized.withColumn("linked", p * sizes >= q * F.col("d"))
        reach = p * (sizes + 2 * F.floor(100 * F.col("n_centre") / percent))
        sized = sized.withColumn("far", (F.col("d") > F.col("n")) & (q * F.col("d") > reach))
        kept = F.when(~F.col("linked"), F.col("items")).alias("items")
        sized = sized.select("name", "grp", "likes", kept, (F.col("fresh") & F.col("far")).alias("fresh"), "n", "centre", "n_centre", "d", "linked", "far", F.when(~F.col("far"), unlike).alias("diff"))
        sized = staged(sized, "compared")
        turn += 1
        place = F.xxhash64("grp", F.lit(turn)).alias("grp")
        found.append(sized.where("not far").select("name", "centre", "n", place, "linked", (~F.col("linked")).alias("seeks"), "n_centre", "d", "diff"))
        groups = sized.groupBy("grp").agg(count("linked").alias("family"), count("fresh").alias("fresh"), count("not linked").alias("members"))
        groups = groups.where("fresh > 0 and members > 1").select("grp", F.expr(f"family > {FEW} and fresh > {FEW}").alias("again"))
        rest = sized.where("not linked").join(small(staged(groups, "groups_left")), "grp")
        place = F.xxhash64("grp", F.lit(-turn)).alias("grp")
        found.append(rest.where("not again").select("name", "centre", "n", place, "linked", F.col("fresh").alias("seeks"), F.lit(0).alias("n_centre"), F.col("n").alias("d"), F.col("items").alias("diff")))
        left = rest.where("again").select("name", "grp", "likes", "items", "fresh")
        if left.isEmpty():
            return reduce(DataFrame.union, found)


def _in_company(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` without the sets that can't have a link in their group.

    A set lacks few of its items in any set that it is linked to. So one with more items
    that no other set of the group has is alone. A third of all items, by their hashes,
    tells that of most such sets; the other items of those needn't be counted.
    """
    third = F.filter("diff", lambda item: item < F.lit(-(1 << 63) + (1 << 64) // 3))
    single = rows.select("grp", "name", F.explode(third).alias("item")).groupBy("grp", "item").agg(F.min("name").alias("name"), F.count("*").alias("sets"))
    single = single.where("sets = 1").groupBy("grp", "name").agg(F.count("*").alias("single"))
    # Of a whole set, and of a difference from a typical set.
    lacking = F.when(F.col("n_centre") == 0, F.floor(F.lit(100 - percent) * F.col("n") / 100)).otherwise(_reach(percent))
    alone = single.join(rows.select("grp", "name", lacking.alias("lacking")), ["grp", "name"]).where("single > lacking").select("grp", "name")
    return staged(rows.join(small(staged(alone, "alone")), ["grp", "name"], "left_anti"), "in_company")


def _reach(percent: int) -> F.Column:
    """Most items in which a set of n can differ from one that it is linked to."""
    return F.floor(F.lit(100 - percent) * F.col("n") / percent)


def _links_by_difference(apart: DataFrame, percent: int) -> DataFrame:
    """Links of the sets that seek more than that to their group's typical set.

    Sets x and y differ in what their differences from one reference don't share.
    For a link with an unlinked x, the two differences overlap in more than half of
    y's; rarest items first, a prefix of each then holds a common item.
    """
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    open_groups = apart.groupBy("grp").agg(count("seeks").alias("seeking"), F.count("*").alias("members"), F.min("n_centre").alias("n_centre"))
    # A set has already been compared with the typical one.
    open_groups = open_groups.where("seeking > 0 and members > if(n_centre = 0, 1, 2)")
    open_groups = staged(open_groups.select("grp"), "open_groups")
    rows = _in_company(apart.join(small(open_groups), "grp"), percent)
    # Items that only one set of a group has can't be met; their number alone counts.
    items = rows.select("grp", "name", "n", "n_centre", "d", "seeks", F.explode("diff").alias("item"))
    items = items.withColumn("sets", F.count("*").over(Window.partitionBy("grp", "item"))).where("sets > 1")
    p, q = 100 - percent, 100 + percent
    reach = _reach(percent)
    half = F.ceil((F.col("d") + F.lit(p) * (F.col("n_centre") - F.col("n")) / q) / 2 - 1e-9)
    floor_any = F.greatest(F.lit(1), F.col("d") - reach)
    own = Window.partitionBy("grp", "name")
    alone = F.col("d") - F.count("*").over(own)
    ranked = items.withColumn("at", alone + F.row_number().over(own.orderBy("sets", "item")) - 1).where(F.col("at") <= F.col("d") - floor_any)
    ranked = staged(ranked.withColumn("indexed", F.col("at") <= F.col("d") - F.greatest(floor_any, half)), "prefixes")
    x = ranked.where("seeks").select("grp", "item", *(F.col(c).alias(f"{c}_x") for c in ("name", "n", "d", "at")))
    y = ranked.where("indexed").select("grp", "item", *(F.col(c).alias(f"{c}_y") for c in ("name", "n", "d", "at")))
    fits = F.expr(f"name_x <> name_y and {q} * (d_x + d_y - 2 * least(d_x - at_x, d_y - at_y)) <= {p} * (n_x + n_y)")
    pairs = x.join(y, ["grp", "item"]).where(fits).select("grp", F.greatest("name_x", "name_y").alias("a"), F.least("name_x", "name_y").alias("b")).distinct()
    side = lambda c: rows.select("grp", F.col("name").alias(c), F.col("n").alias(f"n_{c}"), F.col("diff").alias(f"diff_{c}"))
    both = pairs.join(side("a"), ["grp", "a"]).join(side("b"), ["grp", "b"])
    differ = F.size("diff_a") + F.size("diff_b") - 2 * F.size(F.array_intersect("diff_a", "diff_b"))
    return both.where(p * (F.col("n_a") + F.col("n_b")) >= q * differ).select("a", "b")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, key, n_shingles, component_id, first``: the last is the key of the group's first row."""
    sets, links = ngram_links(docs, words, percent)
    roots = components(links)
    tied = sets.join(roots, sets.name == roots.node, "left").select("doc_id", "key", "n_shingles", F.coalesce("root", "name").alias("group"))
    tied = staged(tied, "tied")
    least = tied.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "key")).alias("first"))
    found = tied.join(least, "group", "left")
    return found.select("doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("first.key", "key").alias("first"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links reach, the document itself
    included. A document of fewer than ``words`` words has its whole sequence as its
    only n-gram. A null, empty or blank text has an empty set and is alone. Rows that
    repeat a doc_id each get a row. An empty table gives an empty result.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Of equal rows one stays. Unlike texts that share a doc_id aren't duplicates. Rows with
    an empty text or a null doc_id all stay.
    """
    rows = staged(_grouped(docs.where("doc_id is not null"), words, percent), "groups")
    gone = rows.where("key <> first").select(F.col("key").alias("_key")).distinct()
    kept = docs.join(small(gone), row_key() == F.col("_key"), "left_anti")
    repeated = rows.where("n_shingles > 0 and key = first").groupBy(F.col("key").alias("_key")).count().where("count > 1").select("_key")
    if repeated.isEmpty():
        return kept
    again = kept.withColumn("_row", row_key()).join(small(repeated), F.col("_row") == F.col("_key"), "left_semi").dropDuplicates(["_row"]).drop("_row")
    return kept.join(small(repeated), row_key() == F.col("_key"), "left_anti").unionByName(again)

"""Finding benchmark passages in a corpus with a positional inverted index.

The index is a table with one row for each stretch of about a megabyte of text: for
every term of the benchmark, the positions at which the stretch has it. A phrase is
looked up by shifting its terms' position lists by their offsets in the phrase and
intersecting them, the rarest term's list first, so most phrases end after one
short list. Phrases with most of their terms close to their places are told as near
matches. Many phrases are looked up at a time.

Nothing is shuffled but the matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import map_batches, row_key, scratch, small, staged
from sparsely.llm.tokens import ALPHANUMERIC, U, tokens

#: Characters of benchmark text looked up in one pass; larger benchmarks take several.
PASS_CHARS = 64_000_000
#: Phrases, and beginnings of phrases, looked at together.
TOGETHER = 1 << 16

INDEX = "keys array<long>, ids array<long>, starts array<int>, terms array<int>, lists array<int>, positions array<int>"
MATCHES = "key long, item int, at int, words int, near boolean"


class Phrases:
    """The runs of ``window`` words of some texts; a shorter text is one run."""

    def __init__(self, texts: list[str | None], window: int):
        found = [h[a:b] for _, h, at in tokens(pa.array(texts, pa.string()), ALPHANUMERIC) for a, b in zip(at[:-1], at[1:])]
        self.terms = np.unique(np.concatenate([np.zeros(0, U), *found]))
        #: By number of words: the runs as rows of term numbers, and each run's text.
        self.runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_length: dict[int, list] = {}
        for item, words in enumerate(found):
            if len(words):
                n = min(window, len(words))
                runs = np.lib.stride_tricks.sliding_window_view(np.searchsorted(self.terms, words), n)
                by_length.setdefault(n, []).append((runs, np.full(len(runs), item)))
        for n, parts in by_length.items():
            self.runs[n] = tuple(np.concatenate([p[k] for p in parts]) for k in range(2))


def _index(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, at in tokens(batch.column(2), ALPHANUMERIC):
                if len(terms):
                    term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    places = np.flatnonzero(terms[term] == hashes)
                else:
                    term, places = hashes[:0], np.zeros(0, np.int64)
                order = np.argsort(term[places], kind="stable")
                listed, starts = np.unique(term[places][order], return_index=True)
                docs = batch.slice(row, len(at) - 1)
                values = (docs.column(0).to_pylist(), docs.column(1).to_pylist(), at, listed, np.append(starts, len(places)), places[order])
                types = (pa.int64(), pa.int64(), *[pa.int32()] * 4)
                yield pa.record_batch([pa.array([v], pa.list_(t)) for v, t in zip(values, types)], ["keys", "ids", "starts", "terms", "lists", "positions"])

    return run


class Positions:
    """Where a stretch of texts has each term; texts are ``gap`` words apart, so that no phrase spans two."""

    def __init__(self, n_terms: int, gap: int, starts: np.ndarray, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray):
        self.gap = gap
        self.starts = starts[:-1] + gap * np.arange(1, len(starts), dtype=np.int64)
        self.ends = self.starts + np.diff(starts)
        self.span = int(starts[-1]) + gap * (len(starts) + 1)
        counts = np.diff(lists)
        self.length, self.first = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
        self.length[terms], self.first[terms] = counts, lists[:-1]
        #: Each term's positions lie in a range of their own; those of missing terms in an empty one.
        self.base = np.full(n_terms, len(terms) * self.span)
        self.base[terms] = np.arange(len(terms)) * self.span
        text = np.searchsorted(starts, positions, "right") - 1
        self.places = np.repeat(self.base[terms], counts) + positions + gap * (text + 1)

    def _standing(self, runs, order, at, may_miss: int, slack: int) -> np.ndarray:
        """Those of the beginnings ``at`` around which at most ``may_miss`` terms are missing."""
        missed = np.zeros(len(at), int)
        for rank in range(runs.shape[1]):
            row, begin = np.divmod(at, self.span)
            o = order[row, rank]
            place = self.base[runs[row, o]] + begin + o
            missed += np.searchsorted(self.places, place + slack, "right") == np.searchsorted(self.places, place - slack, "left")
            at, missed = at[missed <= may_miss], missed[missed <= may_miss]
        return at

    def begins(self, runs: np.ndarray, may_miss: int = 0, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(run, text, word) where runs begin of which all but ``may_miss`` terms are within ``slack`` words of their places.

        One of the ``may_miss + 1`` rarest terms is there, up to ``slack`` words from its
        place; the others are then within twice that of theirs. Of neighbouring beginnings
        of a run the middle one is told.
        """
        counts = self.length[runs]
        order = np.argsort(np.where(counts > 0, counts, 1 << 40), axis=1, kind="stable")
        absent = (counts == 0).sum(axis=1)
        found = [np.zeros(0, np.int64)]
        for rank in range(may_miss + 1):
            rows = np.flatnonzero(absent + rank <= may_miss)
            o = order[rows, rank]
            term = runs[rows, o]
            n = self.length[term]
            for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(n) // TOGETHER)) + 1):
                times = n[part]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                place = self.places[np.repeat(self.first[term[part]], times) + nth]
                at = place + np.repeat(rows[part] * self.span - self.base[term[part]] - o[part], times)
                found.append(self._standing(runs, order, at, may_miss, 2 * slack))
        at = np.unique(np.concatenate(found))
        if slack:
            at = np.unique(at[:, None] + np.arange(-slack, slack + 1))
            at = self._standing(runs, order, at, may_miss, slack)
            edge = np.flatnonzero(np.diff(at) > 1)
            at = (at[np.append(0, edge + 1)] + at[np.append(edge, len(at) - 1)]) // 2 if len(at) else at
        row, begin = np.divmod(at, self.span)
        text = np.searchsorted(self.ends, begin - slack, "right")
        return row, text, np.maximum(begin - self.starts[text], 0)


def _look_up(phrases, slack: int, near_share: float):
    """Matches of all phrases in index rows. ``phrases`` is a broadcast variable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = phrases.value
        gap = max(known.runs, default=0) + 4 * slack + 1
        for batch in batches:
            for r in range(batch.num_rows):
                keys, _, *lists = (c[r].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                stretch = Positions(len(known.terms), gap, *lists)
                for n, (runs, items) in known.runs.items():
                    may_miss = n - max(2, int(np.ceil(near_share * n)))
                    for first in range(0, len(runs), TOGETHER):
                        some = runs[first : first + TOGETHER]
                        for near in (False, True) if n > 3 else (False,):
                            row, text, at = stretch.begins(some, may_miss, slack) if near else stretch.begins(some)
                            columns = (keys[text], items[first + row], at, np.full(len(at), n), np.full(len(at), near))
                            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_())
                            yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, kinds)], ["key", "item", "at", "words", "near"])

    return run


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 3, near_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """``(rows, matches)`` of ``docs(doc_id, text)`` and ``items(item_id, text)``.

    ``rows`` has key, doc_id and n_words for each row of ``docs``. ``matches`` has key,
    item_id, at (word position, from 0), words and near: each place at which a run of
    ``window`` words of an item, or a whole shorter item, stands in a document. Where
    near is true, at least ``near_share`` of the run's words are within ``slack`` words of
    their places.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    Null and wordless texts match nothing.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(chars // PASS_CHARS + 1)
    rows, matches = None, []
    for k in range(passes):
        part = sorted(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect())
        phrases = Phrases([text for _, text in part], window)
        index = staged(map_batches(docs, _index(phrases.terms), INDEX), "positions")
        found = map_batches(index, _look_up(context.broadcast(phrases), slack, near_share), MATCHES)
        names = F.broadcast(docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(part)], "item int, item_id string"))
        matches.append(staged(found.distinct().join(names, "item").drop("item"), "matches"))
        rows = rows or index
    each = F.arrays_zip("keys", "ids", F.slice("starts", 1, F.size("keys")).alias("a"), F.slice("starts", 2, F.size("keys")).alias("b"))
    rows = rows.select(F.explode(each).alias("d")).select(F.col("d.keys").alias("key"), F.col("d.ids").alias("doc_id"), (F.col("d.b") - F.col("d.a")).cast("long").alias("n_words"))
    for more in matches[1:]:
        matches[0] = matches[0].union(more)
    return rows, matches[0]


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each row of ``docs`` is benchmark text.

    Returns doc_id, n_words, n_hit (words inside an exact match), n_items and
    items_sha256 (items with exact matches; SHA-256 of their ids, sorted as strings and
    joined by commas), contaminated (n_hit is ``share`` of the words or more, and not 0),
    n_near_items and key (hash of doc_id and text). A null text has no words. Rows that repeat each get a row.
    """
    rows, matches = phrase_matches(docs, items, window)
    exact = ~F.col("near")
    spans = F.collect_set(F.when(exact, F.struct("at", "words")))
    ids = F.array_sort(F.collect_set(F.when(exact, F.col("item_id"))))
    hits = matches.groupBy("key").agg(spans.alias("spans"), ids.alias("items"), F.count_distinct(F.when(F.col("near"), F.col("item_id"))).alias("n_near_items"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["words"] - 1)))
    hits = hits.select("key", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), "items", "n_near_items")
    rows = rows.join(small(staged(hits, "hits")), "key", "left")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_of), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        "key",
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without its contaminated rows. Other rows of the same doc_id stay."""
    with scratch(docs.sparkSession) as kept:
        found = contamination(docs, items, **options).where("contaminated").select(F.col("key").alias("_key")).distinct()
        found = kept(found, "contaminated")
    return docs.join(small(found), row_key() == F.col("_key"), "left_anti")

"""Language identification in two steps: the family, then the language within it.

Texts are described by their letter trigrams. Linear classifiers choose the
family, one against the rest. Within a family, whose languages are easily mistaken
for each other, a linear support vector machine decides between each two, and the
language that wins most duels is the answer.

Training uses a bounded sample of labelled texts; prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import fraction, map_batches
from sparsely.llm.tokens import byte_chunks

#: Languages of one family are hard to tell apart; a language not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
CELLS = 1 << 16
UNKNOWN = "und"

_fold = np.arange(256, dtype=np.uint32)
_fold[65:91] += 32
_fold[[b for b in range(128) if not chr(b).isalpha()]] = 0


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(cell of each byte's trigram, row offsets); cell 0 stands for what isn't within a word."""
    for _, data, at in byte_chunks(texts):
        b = np.zeros(len(data) + 2, np.uint32)
        b[1:-1] = _fold[data]
        cells = ((b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
        cells = np.where(b[1:-1] > 0, (cells >> np.uint32(16)) | np.uint32(1), np.uint32(0))
        yield cells, at


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, counts = [], []
        for found, at in trigrams(batch.column(1)):
            for a, b in zip(at[:-1], at[1:]):
                c, n = np.unique(found[a:b][found[a:b] > 0], return_counts=True)
                cells.append(c.astype(np.int32))
                counts.append(n.astype(np.float32))
        yield pa.record_batch([batch.column(0), pa.array(cells, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], ["lang", "cells", "counts"])


def _separator(rows: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, passes: int = 6, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine, by averaged subgradient steps in fixed order."""
    w, total, scale = np.zeros(CELLS), np.zeros(CELLS), 1.0
    weight = np.where(sides > 0, len(sides) / max(1, 2 * (sides > 0).sum()), len(sides) / max(1, 2 * (sides < 0).sum()))
    order = np.random.default_rng(0)
    step = 0
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            scale *= 1 - rate * penalty
            cells, x = rows[k]
            if sides[k] * scale * (w[cells] @ x) < 1:
                w[cells] += rate * weight[k] * sides[k] / scale * x
        total += scale * w
    return total / passes


@dataclass
class LanguageModel:
    languages: list[str]
    families: list[list[int]]
    duels: list[tuple[int, int]]
    weights: np.ndarray  # a column for each family, then one for each duel
    scales: np.ndarray  # typical mean weight of a trigram in a training text, by column

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language of each text, and a confidence from 0 to 1."""
        langs, scores = [], []
        for cells, at in trigrams(texts):
            sums = np.zeros((len(cells) + 1, self.weights.shape[1]))
            np.cumsum(self.weights[cells], axis=0, out=sums[1:])
            known = np.append(0, np.cumsum(cells > 0))
            mean = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(known[at[1:]] - known[at[:-1]], 1)[:, None] / self.scales
            lang, score = self._decide(mean)
            langs.append(lang)
            scores.append(score)
        return np.concatenate([np.zeros(0, int), *langs]), np.concatenate([np.zeros(0), *scores])

    def _decide(self, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, sure = len(self.families), 1 / (1 + np.exp(-np.clip(4 * mean, -50, 50)))
        family = mean[:, :n].argmax(axis=1)
        wins, score = np.zeros((len(mean), len(self.languages))), sure[np.arange(len(mean)), family]
        for f, members in enumerate(self.families):
            wins[np.ix_(family == f, members)] += 1
        for k, (a, b) in enumerate(self.duels):
            wins[:, a] += np.where(wins[:, a] > 0, sure[:, n + k] > 0.5, 0) + 1e-3 * sure[:, n + k] * (wins[:, a] > 0)
            wins[:, b] += np.where(wins[:, b] > 0, sure[:, n + k] <= 0.5, 0) + 1e-3 * (1 - sure[:, n + k]) * (wins[:, b] > 0)
        lang = wins.argmax(axis=1)
        for k, (a, b) in enumerate(self.duels):
            score = np.where(lang == a, np.minimum(score, sure[:, n + k]), np.where(lang == b, np.minimum(score, 1 - sure[:, n + k]), score))
        return lang, score


def train(labelled: DataFrame, per_language: int = 1000, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel | None:
    """A model from ``labelled(doc_id, text, lang)``, or None if it has no text with a language.

    Rows without a text or a language are left out. Of each language about
    ``per_language`` texts are used, drawn by a hash; this bounds what the driver holds.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang"))
    drawn = labelled.where(fraction("doc_id", F.crc32("text"), seed=5) < rate).select("lang", "text")
    rows = sorted((r.lang, r.cells, r.counts) for r in map_batches(drawn, _counted, "lang string, cells array<int>, counts array<float>").collect() if r.cells)
    languages = sorted({lang for lang, _, _ in rows})
    family_of = {lang: name for name, members in families.items() for lang in members}
    names = sorted({family_of.get(lang, lang) for lang in languages})
    members = [[k for k, lang in enumerate(languages) if family_of.get(lang, lang) == name] for name in names]
    duels = [pair for group in members for pair in combinations(group, 2)]
    lang = np.array([languages.index(r[0]) for r in rows])
    vectors = [(np.array(c), np.array(n) / np.linalg.norm(n)) for _, c, n in rows]
    columns, scales = [], []
    for yes, no in [(g, [k for k in range(len(languages)) if k not in g]) for g in members] + [([a], [b]) for a, b in duels]:
        used = np.flatnonzero(np.isin(lang, yes + no))
        w = _separator([vectors[k] for k in used], np.where(np.isin(lang[used], yes), 1, -1))
        columns.append(w)
        scales.append(np.median([abs(w[vectors[k][0]] @ vectors[k][1]) / vectors[k][1].sum() for k in used]) or 1.0)
    weights = np.stack(columns, axis=1)
    weights[0] = 0
    return LanguageModel(languages, members, duels, weights.astype(np.float32), np.array(scales))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = model.value.predict(batch.column(0))
            names = pa.array(model.value.languages, pa.string()).take(pa.array(lang))
            yield pa.record_batch([*batch.columns, names, pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    return run


def readable() -> F.Column:
    """Whether the text has a letter."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) from the column text alone.

    A null text, or one without a letter, gets ``und`` and the score 0, as does every
    text if there is no model. Columns already called so are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    columns = ["text", *(c for c in docs.columns if c != "text")]
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    found = map_batches(docs.select(*columns), _predict(docs.sparkSession.sparkContext.broadcast(model)), schema)
    return found.select(*docs.columns, F.when(readable(), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(readable(), F.col("score")).otherwise(0.0).alias("score"))

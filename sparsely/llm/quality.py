"""Choosing good documents by importance resampling.

Two generative models of hashed n-grams, one of target texts and one of all texts,
give each document the logarithm of its likelihood ratio. Adding Gumbel noise and
keeping the k highest sums draws k documents without replacement, with odds in
proportion to the ratio.

N-grams are counted in hashed cells, whose number grows with the text as that of distinct
n-grams does. Tasks send their counts packed by blocks of cells. A cell's ratio takes one byte,
so that tasks can hold the whole table; a very large one is used a slice at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import fraction, map_batches, row_key, small, staged
from sparsely.llm.tokens import U, WORDS_AND_SIGNS, mix, shingles, tokens

#: Cells for the root of each byte of text.
CELLS = 1024
#: Cells whose counts travel together, as a power of two.
BLOCK_BITS = 16
#: Cells of which a task holds the ratios at a time, as a power of two.
SLICE_BITS = 28
#: Occurrences counted at a time.
COUNTED = 1 << 23
#: Steps of a stored ratio for each unit.
STEPS = 16


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-grams, row of each) for runs of rows: single tokens, then pairs."""
    for first, hashes, at in tokens(texts, WORDS_AND_SIGNS):
        row = first + np.repeat(np.arange(len(at) - 1), np.diff(at))
        together = row[1:] == row[:-1]
        pairs = mix(shingles(hashes, 2))[together] if len(hashes) > 1 else hashes[:0]
        yield np.concatenate([hashes, pairs]), np.concatenate([row, row[1:][together]])


def cell_bits(text_bytes: int) -> int:
    """The number of cells for so much text, as a power of two."""
    return max(BLOCK_BITS, math.ceil(math.log2(CELLS * math.sqrt(max(text_bytes, 1)))))


def _packed(cells: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Counts of cells, a row for each block that has any; those of target texts lie 2**bits cells further."""
    known, counts = np.unique(np.concatenate(cells), return_counts=True)
    blocks, starts = np.unique(known >> U(BLOCK_BITS), return_index=True)
    ends = np.append(starts[1:], len(known))
    places = known.astype(np.uint16)
    # bytes for counts up to 255, four bytes otherwise
    packed = [counts[a:b].astype(np.uint8 if counts[a:b].max() < 256 else np.uint32).tobytes() for a, b in zip(starts, ends)]
    wanted = blocks >> U(bits - BLOCK_BITS) > 0
    block = (blocks & U((1 << bits - BLOCK_BITS) - 1)).astype(np.int64)
    columns = [block, wanted, [places[a:b].tobytes() for a, b in zip(starts, ends)], packed, np.add.reduceat(counts, starts).astype(np.int64)]
    return pa.record_batch([pa.array(c) for c in columns], ["block", "wanted", "places", "counts", "n"])


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            of_target = batch.column(1).to_numpy(zero_copy_only=False).astype(U) << U(bits)
            for grams, row in _grams(batch.column(0)):
                found.append((grams >> U(64 - bits)) | of_target[row])
                n += len(grams)
                if n >= COUNTED:
                    yield _packed(found, bits)
                    found, n = [], 0
        if n:
            yield _packed(found, bits)

    return run


def _ratios(share: float, prior: float):
    """From packed counts in order of blocks: each block's ratios."""

    def ratios(block: int, sums: np.ndarray) -> pa.RecordBatch:
        steps = STEPS * np.log((sums[1] + prior) / (sums.sum(axis=0) * share + prior))
        # rounded up or down by a fixed draw for each cell, so that many equal ratios add up right
        steps = np.floor(steps + np.random.default_rng(block).random(len(steps)))
        return pa.record_batch([pa.array([block]), pa.array([np.clip(steps, -127, 127).astype(np.int8).tobytes()])], ["block", "ratios"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, None
        for batch in batches:
            for block, wanted, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if block != current:
                    if current is not None:
                        yield ratios(current, sums)
                    current, sums = block, np.zeros((2, 1 << BLOCK_BITS), np.int64)
                places = np.frombuffer(places, np.uint16)
                sums[int(wanted), places] += np.frombuffer(counts, np.uint8 if len(counts) == len(places) else np.uint32)
        if current is not None:
            yield ratios(current, sums)

    return run


def _score(table, first: int, bits: int):
    """Each text's sum of ratios over the cells of one slice, added to its sum so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = table.value
        for batch in batches:
            total = batch.column(3).to_numpy().copy()
            for grams, row in _grams(batch.column(2)):
                at = (grams >> U(64 - bits)) - U(first)
                inside = at < U(len(ratios))
                total += np.bincount(row[inside], ratios[at[inside]], minlength=len(total)) / STEPS
            yield pa.record_batch([*batch.columns[:3], pa.array(total)], ["doc_id", "key", "text", "log_ratio"])

    return run


def log_ratios(docs: DataFrame, prior: float = 3.0, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``doc_id, key, log_ratio`` for each row of ``docs(doc_id, text, wanted)``; key is a hash of the first two.

    The target model is that of the rows with ``wanted``. ``prior`` is a number of
    occurrences, spread like all texts, that is added to each cell of both models: rare
    n-grams then say little. A text without tokens has the ratio 0. An n-gram's ratio is kept
    in steps of a sixteenth, up to 8 either way. Beyond ``2**slice_bits`` cells, texts are
    scored a slice at a time; results are the same.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("wanted", F.lit(False)).alias("wanted"))
    bits = cell_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    counts = map_batches(docs.select("text", "wanted"), _count(bits), "block long, wanted boolean, places binary, counts binary, n long")
    counts = staged(counts, "cell_counts")
    total = {r.wanted: r.n for r in counts.groupBy("wanted").agg(F.sum("n").alias("n")).collect()}
    share = total.get(True, 0) / max(sum(total.values()), 1)
    packed = counts.drop("n").repartition("block").sortWithinPartitions("block")
    table = staged(map_batches(packed, _ratios(share, prior), "block long, ratios binary"), "ratios")
    rows = docs.select("doc_id", row_key().alias("key"), "text", F.lit(0.0).alias("log_ratio"))
    held = 1 << min(bits, max(slice_bits, BLOCK_BITS))
    for first in range(0, 1 << bits, held):
        ratios = np.zeros(held, np.int8)
        inside = table.where(F.col("block").between(first >> BLOCK_BITS, (first + held - 1) >> BLOCK_BITS))
        for row in inside.toLocalIterator():
            at = (row.block << BLOCK_BITS) - first
            ratios[at : at + (1 << BLOCK_BITS)] = np.frombuffer(row.ratios, np.int8)
        shared = docs.sparkSession.sparkContext.broadcast(ratios)
        rows = map_batches(rows, _score(shared, first, bits), "doc_id long, key long, text string, log_ratio double")
    return rows.select("doc_id", "key", "log_ratio")


def highest(rows: DataFrame, score: str, k: int) -> DataFrame:
    """The k rows of the staged table ``rows`` with the highest score, ties by the smaller ``tie``.

    Quantiles narrow the range in which the k-th score lies until few rows are in it;
    only those are put in order.
    """
    inside, above = rows, 0
    while True:
        n = inside.count()
        if k - above <= 0 or not n:
            return rows.where(F.lit(False)) if k <= 0 else rows
        if n <= 100_000:
            break
        share = 1 - (k - above) / n
        low, high = inside.agg(F.percentile_approx(score, [max(0.0, share - 0.01), min(1.0, share + 0.01)], 1000)).first()[0]
        over = inside.where(F.col(score) > high).count()
        narrower = inside.where(F.col(score).between(low, high))
        if not over < k - above <= over + narrower.count() or low == high:
            break
        inside, above = narrower, above + over
    last = inside.orderBy(F.desc(score), "tie").limit(k - above).agg(F.min(F.struct(score, (-F.col("tie")).alias("tie")))).first()[0]
    return rows.where((F.col(score) > last[0]) | ((F.col(score) == last[0]) & (-F.col("tie") >= last[1])))


def resampled(docs: DataFrame, share: float, seed: int = 29) -> DataFrame:
    """A sample of ``share`` of the rows of ``docs(doc_id, text, wanted)``, as doc_id, log_ratio, score.

    Rows are drawn without replacement with odds of ``exp(log_ratio)``. Reruns draw the
    same rows. Rows that repeat doc_id and text have one score, and as many of them are drawn as
    the size asks for. A null doc_id is a value like others. An empty table gives none.
    """
    noise = -F.log(-F.log(fraction("key", seed=seed)))
    scored = log_ratios(docs).withColumn("score", F.col("log_ratio") + noise)
    rows = staged(scored.withColumn("tie", F.monotonically_increasing_id()), "scores")
    return highest(rows, "score", round(share * rows.count())).select("doc_id", "log_ratio", "score")


def with_labels(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """``docs`` with ``wanted``, true for labelled good and harmless texts; and their share of the labelled."""
    wanted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = staged(labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.coalesce(wanted, F.lit(False))).alias("wanted")), "labels")
    share = labels.agg(F.avg(F.col("wanted").cast("int"))).first()[0]
    return docs.drop("wanted").join(small(labels), "doc_id", "left"), 1.0 if share is None else share

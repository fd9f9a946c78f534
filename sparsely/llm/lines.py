"""Dropping lines that many documents share, such as menus and notices.

A line goes by its key: the line without white space at its ends, A-Z as a-z. Documents are
counted for every distinct key's hash. Those of keys found often enough are dealt to
shards by hash, and a task builds a minimal perfect hash for each shard: a few bits
a key that give every key a place of its own. At that place, arrays hold the key's
fingerprint, which tells it from keys that aren't indexed, and its number of documents.

Documents then look their lines up in the arrays, so lines aren't joined. The most
frequent keys, up to a fixed number, are sent to every task. What goes beyond stays in its
shards, and the hashes of the documents' other lines visit them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import map_batches, small, staged
from sparsely.llm.tokens import SPACED, U, byte_chunks, mix, signed, span_hashes

#: Keys that one shard holds, about.
SHARD_KEYS = 1 << 16
#: Keys sent to every task at most; some 15 bytes each.
EVERYWHERE = 1 << 22
#: (row, key) pairs counted together before they are passed on.
TOGETHER = 1 << 20

ARRAYS = "shard int, sizes array<int>, bits binary, prints binary, counts binary"


def line_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of some texts, and the number of lines before each text."""
    ends = np.flatnonzero(data == 10)
    row = np.searchsorted(at, ends, "right") - 1
    first = np.searchsorted(ends, at) + np.arange(len(at))
    starts, stops = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
    broken = np.arange(len(ends)) + row
    stops[broken], stops[first[1:] - 1] = ends, at[1:]
    starts[broken + 1], starts[first[:-1]] = ends + 1, at[:-1]
    return starts, stops, first


def line_keys(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every line's key, and whether the line has one; blank lines have none."""
    visible = np.flatnonzero(SPACED[data])
    first, last = np.searchsorted(visible, starts), np.searchsorted(visible, stops)
    filled, hashes = last > first, np.zeros(len(starts), U)
    hashes[filled] = span_hashes(data, visible[first[filled]], visible[last[filled] - 1] + 1)
    return hashes, filled


def _keys_of_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) for every distinct key of each text."""
    for row, data, at in byte_chunks(texts):
        starts, stops, first = line_spans(data, at)
        hashes, filled = line_keys(data, starts, stops)
        rows, hashes = (np.repeat(np.arange(len(at) - 1), np.diff(first)) + row)[filled], hashes[filled]
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        yield rows[new], hashes[new]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([np.zeros(0, U), *found]), return_counts=True)
        found.clear()
        return pa.record_batch([pa.array(signed(keys)), pa.array(n)], ["key", "documents"])

    for batch in batches:
        for _, keys in _keys_of_rows(batch.column(0)):
            found.append(keys)
            if sum(map(len, found)) >= TOGETHER:
                yield counted()
    yield counted()


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> U(32)) * U(shards)) >> U(32)


class Shard:
    """Numbers of documents of some keys, by a minimal perfect hash.

    At each level, a key takes the bit that a hash of the level gives it, unless another key
    wants the same; those go on to the next level. A key's place is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: bytes, prints: bytes, counts: bytes):
        self.sizes, self.bits = sizes, np.frombuffer(bits, np.uint8)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int32))
        self.prints, self.counts = np.frombuffer(prints, U), np.frombuffer(counts, np.int32)

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys + U(level + 1)) % U(size)

    @classmethod
    def arrays(cls, keys: np.ndarray, documents: np.ndarray) -> tuple[list[int], bytes, bytes, bytes]:
        """What the constructor takes, for distinct keys."""
        sizes, bits, left = [], [], keys
        while len(left):
            size = 8 * (len(left) // 4 + 1)
            at = cls._bit(left, len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        packed = np.concatenate([np.zeros(0, np.uint8), *bits]).tobytes()
        place = cls(sizes, packed, b"", b"")._places(keys)
        order = np.argsort(place)
        return sizes, packed, keys[order].tobytes(), np.minimum(documents[order], (1 << 31) - 1).astype(np.int32).tobytes()

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Every indexed key's own place; any place, or -1, for other keys."""
        places, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._bit(keys[left], level, size).astype(np.int64)
            byte, mask = self.bits[start + at // 8], (1 << (at % 8)).astype(np.uint8)
            hit = (byte & mask) > 0
            places[left[hit]] = (self.before[start + at // 8] + np.bitwise_count(byte & (mask - np.uint8(1))))[hit]
            left, start = left[~hit], start + size // 8
        return places

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """Number of documents of each key; 0 if it isn't indexed."""
        places = self._places(keys)
        return np.where((places >= 0) & (self.prints[places] == keys), self.counts[places], 0)


def _build(shard: tuple, rows: pa.Table) -> pa.Table:
    keys, documents = (rows[name].to_numpy() for name in ("key", "documents"))
    sizes, *packed = Shard.arrays(keys.view(U), documents)
    columns = [pa.array([shard[0].as_py()], pa.int32()), pa.array([sizes], pa.list_(pa.int32())), *(pa.array([value]) for value in packed)]
    return pa.table(columns, ["shard", "sizes", "bits", "prints", "counts"])


def _index(counts: DataFrame, keys: int) -> tuple[DataFrame, int]:
    """The arrays of all shards for ``counts(key, documents)``, and the number of shards."""
    shards = keys // SHARD_KEYS + 1
    shard = F.shiftright(F.shiftrightunsigned("key", 32) * shards, 32).cast("int")
    return staged(counts.withColumn("shard", shard).groupBy("shard").applyInArrow(_build, ARRAYS), "line_index"), shards


class Index:
    """Some shards' arrays in one task."""

    def __init__(self, rows: list[tuple], shards: int):
        self.shards, self.held = shards, {row[0]: Shard(*row[1:]) for row in rows}

    def documents(self, keys: np.ndarray) -> np.ndarray:
        found, shard = np.zeros(len(keys), np.int64), shard_of(keys, self.shards)
        order = np.argsort(shard, kind="stable")
        names, starts = np.unique(shard[order], return_index=True)
        for name, mine in zip(names.tolist(), np.split(order, starts[1:])):
            if name in self.held:
                found[mine] = self.held[name].documents(keys[mine])
        return found


def _visitors(rows: list[tuple], held: int, shards: int):
    """Keys of each text that the arrays at hand don't know, and the shard that may."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(rows, held)
        for batch in batches:
            names = batch.column(0).to_numpy()
            for row, keys in _keys_of_rows(batch.column(1)):
                new = index.documents(keys) == 0
                shard = shard_of(keys[new], shards).astype(np.int32)
                yield pa.record_batch([pa.array(shard), pa.array(names[row[new]]), pa.array(signed(keys[new]))], ["shard", "name", "key"])

    return run


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of shards, each one's arrays first: the visiting keys that it holds."""
    shard = held = None
    for batch in batches:
        shards, keys = batch.column(0).to_numpy(), batch.column(2).fill_null(0).to_numpy().view(U)
        arrays, known = batch.column(3), np.zeros(len(batch), bool)
        for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist()], [*cuts[1:], len(batch)]):
            if start < end and arrays[start].is_valid:
                shard, held = shards[start], Shard(*arrays[start].as_py().values())
                start += 1
            if start < end and shards[start] == shard:
                known[start:end] = held.documents(keys[start:end]) > 0
        yield pa.record_batch([batch.column(1), batch.column(2)], ["name", "key"]).filter(pa.array(known))


def _dropped(rows: list[tuple], held: int):
    """Texts without their frequent lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(rows, held)
        for batch in batches:
            texts, lines, gone = batch.column(1).to_pylist(), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, data, at in byte_chunks(batch.column(1)):
                starts, stops, first = line_spans(data, at)
                keys, filled = line_keys(data, starts, stops)
                drop = filled & (index.documents(keys) > 0)
                for k in range(len(at) - 1):
                    mine = slice(first[k], first[k + 1])
                    if (rare := batch.column(2)[row + k]).is_valid:
                        drop[mine] |= filled[mine] & np.isin(signed(keys[mine]), rare.values.to_numpy())
                    lines[row + k], gone[row + k] = first[k + 1] - first[k], drop[mine].sum()
                    if gone[row + k]:
                        kept = np.flatnonzero(~drop[mine]) + first[k]
                        texts[row + k] = b"\n".join(data[starts[i] : stops[i]].tobytes() for i in kept).decode()
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(lines), pa.array(gone)], ["row", "text", "n_lines", "n_dropped"])

    return run


def without_shared_lines(docs: DataFrame, documents: int = 10, everywhere: int = EVERYWHERE) -> DataFrame:
    """``docs`` with ``text`` freed of every line whose key is in ``documents`` rows or more.

    All other lines stay as they are. Added columns: n_lines, the number of lines before, and n_dropped;
    columns so called are replaced. Each row counts as a document, also where rows repeat. Blank lines
    have no key and stay. A null text stays null and counts as one blank line, as an empty one does. If all lines
    go, the text is empty. An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    counts = map_batches(docs.select("text"), _count, "key long, documents long").groupBy("key").agg(F.sum("documents").alias("documents"))
    counts = staged(counts.where(F.col("documents") >= documents), "shared_lines")
    # Keys by the power of two that their number of documents reaches: the highest go everywhere.
    steps = counts.groupBy(F.floor(F.log2("documents")).alias("power")).agg(F.count("*").alias("keys")).orderBy(F.desc("power")).collect()
    power, keys = 64, 0
    for step in steps:
        if keys + step["keys"] > everywhere:
            break
        power, keys = step["power"], keys + step["keys"]
    often = F.floor(F.log2("documents")) >= power
    common, held = _index(counts.where(often), keys)
    common = [tuple(row) for row in common.collect()]
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text")
    others = sum(step["keys"] for step in steps) - keys
    if others:
        arrays, shards = _index(counts.where(~often), others)
        named = docs.select(F.xxhash64("text").alias("name"), "text")
        visitors = map_batches(named, _visitors(common, held, shards), "shard int, name long, key long").withColumn("arrays", F.lit(None))
        arrays = arrays.select("shard", F.lit(None).alias("name"), F.lit(None).alias("key"), F.struct("sizes", "bits", "prints", "counts").alias("arrays"))
        met = arrays.union(visitors).repartition("shard").sortWithinPartitions("shard", F.col("arrays").isNull())
        met = map_batches(met, _visit, "name long, key long")
        rare = staged(met.groupBy("name").agg(F.collect_set("key").alias("rare")), "rare_lines")
        rows = rows.withColumn("name", F.xxhash64("text")).join(small(rare, 10_000), "name", "left").select("row", "text", "rare")
    else:
        rows = rows.withColumn("rare", F.lit(None).cast("array<long>"))
    kind = rows.schema["row"].dataType.simpleString()
    found = map_batches(rows, _dropped(common, held), f"row {kind}, text string, n_lines long, n_dropped long")
    order = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*order, "n_lines", "n_dropped")

"""Hashed tokens of whole texts, a batch at a time.

Texts arrive as Arrow string arrays. Their bytes are classified by a table of
256 entries; a token is a longest run of bytes of one class other than 0.
A-Z count as a-z. Each token becomes a 64-bit hash. All of it is array
arithmetic over about a megabyte of text at a time; of a longer text only its
bytes are held at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = np.asarray(x, U)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _classes(kinds: dict[int, int]) -> np.ndarray:
    table = np.ones(256, np.uint8)
    for byte, kind in kinds.items():
        table[byte] = kind
    return table


_SPACE = [0x20, *range(0x09, 0x0E)]
_OTHER_ASCII = [b for b in range(128) if not chr(b).isalnum()]
#: Tokens between ASCII white space.
SPACED = _classes(dict.fromkeys(_SPACE, 0))
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _classes(dict.fromkeys(_OTHER_ASCII, 0))
#: As before, and runs of the other visible characters as tokens of their own.
WORDS_AND_SIGNS = _classes(dict.fromkeys(_OTHER_ASCII, 2) | dict.fromkeys(_SPACE, 0))

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_CODES = (mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15)) | U(1))[_lower]
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; those for a usual stretch of text are kept for the next call."""
    known = _powers.get(base, ())
    if len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, U)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= CHUNK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets into them) for runs of rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each stretch of bytes; stretches are in order and don't overlap. A-Z count as a-z."""
    hashes, first = np.zeros(len(starts), U), 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + CHUNK_BYTES, "right")))
        a, b = starts[first:last] - origin, ends[first:last] - origin
        n = int(b[-1])
        sums = np.zeros(n + 1, U)
        np.cumsum(_CODES[data[origin : origin + n]] * _power(_STEP, n), out=sums[1:])
        hashes[first:last] = mix((sums[b] - sums[a]) * _power(_BACK, n + 1)[a])
        first = last
    return hashes


def tokens(texts: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, row offsets into them) for runs of rows."""
    for row, data, at in byte_chunks(texts):
        n = len(data)
        if not n:
            yield row, np.zeros(0, U), np.zeros(len(at), np.int64)
            continue
        kind = classes[data]
        edge = np.ones(n + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
        edge[at] = True
        edges = np.flatnonzero(edge)
        kept = kind[edges[:-1]] > 0
        starts, ends = edges[:-1][kept], edges[1:][kept]
        yield row, span_hashes(data, starts, ends), np.searchsorted(starts, at)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` tokens; positions whose run leaves the array are left out."""
    if len(hashes) < n:
        return np.zeros(0, U)
    total = np.zeros(len(hashes) - n + 1, U)
    for k in range(n):
        total += hashes[k : k + len(total)] * _power(_STEP, n + 1)[k + 1]
    return mix(total)


def whole(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of a few tokens."""
    return shingles(hashes, len(hashes)) ^ mix(np.array([len(hashes)], U))


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)

"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

The bytes of a batch of texts lie in one Arrow buffer.  Each byte of a word has a random
code, which is multiplied by a random number for its place in the word; a word's hash
is the mixed sum.  So the cost per byte is a few array operations, no Python object is
made per word, and no pattern of letters makes two words meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Texts are handled together up to this many bytes; one longer text is handled alone, whole.
BATCH_BYTES = 500_000
BATCH_TEXTS = 50_000
HASHED_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: White space that separates words: space and the characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = True
NOT_ALPHANUMERIC[48:58] = False
NOT_ALPHANUMERIC[97:123] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multiplier(place: np.ndarray) -> np.ndarray:
    """An odd random number for each place in a word."""
    return mix(place.astype(np.uint64) * np.uint64(BASE) + np.uint64(1)) | np.uint64(1)


_MULTIPLIERS = multiplier(np.arange(256))


def let_go() -> None:
    """Give back what Arrow keeps of earlier batches, so that an executor's workers stay small."""
    pa.default_memory_pool().release_unused()


def batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + BATCH_TEXTS)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    let_go()


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; a run never crosses from one text into the next."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:n]
    end[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span.  Spans are sorted, not empty, and do not overlap."""
    sums = np.zeros(len(starts), np.uint64)
    # A few at a time, so that the arrays stay in the processor's cache.
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES), "right"))
    for first, last in pairwise([0, *cuts[cuts > 0].tolist()]):
        sizes = ends[first:last] - starts[first:last]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(begin[-1] + sizes[-1])
        place = at - np.repeat(begin, sizes)
        by_place = _MULTIPLIERS[place] if sizes.max() <= len(_MULTIPLIERS) else multiplier(place)
        codes = BYTE_CODES[data[at + np.repeat(starts[first:last] - begin, sizes)]]
        sums[first:last] = np.add.reduceat(codes * by_place, begin)
    return mix(sums)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z lower-cased, and for each text the index of its first word (one more at the end)."""
    data = _LOWER[data]
    starts, ends = spans(~separators[data], offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_text(word: str) -> int:
    """The hash that ``words`` gives to this word."""
    data = _LOWER[np.frombuffer(word.encode(), np.uint8)]
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])

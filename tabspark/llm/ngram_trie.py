"""A compact trie of word pairs: Elias-Fano coded keys with quantised values, read from a mapped file.

A key has 48 bits, the context above the successor.  The high bits of all sorted
keys are stored in unary; their ones are monotone pointers into the low bits,
which take whole bytes.  A look-up goes to the range of its high bits and then
searches the successors there, relative to the context.
"""

from __future__ import annotations

import tempfile

import numpy as np

KEY_BITS = 48
_HEADER = 16

#: Values below 2**15 are exact; the other codes rise by a thousandth each, up to 2**63.
LEVELS = np.concatenate([np.arange(1 << 15), 2.0 ** np.linspace(15, 63, 1 << 15)])


def quantised(counts: np.ndarray) -> np.ndarray:
    """The code of the nearest level at or below each count."""
    return (np.searchsorted(LEVELS, counts, "right") - 1).astype(np.uint16)


def encode(keys: np.ndarray) -> bytes:
    """Sorted distinct 48-bit keys in Elias-Fano form, with low parts of whole bytes."""
    size = len(keys)
    low_bytes = min(5, max(1, round((KEY_BITS - np.log2(max(1, size))) / 8)))
    high = (keys >> np.uint64(8 * low_bytes)).astype(np.int64)
    unary = np.zeros(size + (1 << (KEY_BITS - 8 * low_bytes)), np.uint8)
    unary[high + np.arange(size)] = 1
    bits = np.packbits(unary, bitorder="little")
    low = np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    return np.array([size, low_bytes], "<i8").tobytes() + low.tobytes() + bits.tobytes() + bytes(-len(bits) % 8)


class Keys:
    """Reads the output of ``encode`` in place, from bytes or a mapped file; pointers are found in the unary bits."""

    def __init__(self, data: np.ndarray):
        self.size, self.low_bytes = (int(x) for x in np.frombuffer(data[:_HEADER].tobytes(), "<i8"))
        end = _HEADER + self.size * self.low_bytes
        self.low, self.bits = data[_HEADER:end].reshape(self.size, self.low_bytes), data[end:]
        self.words = np.frombuffer(self.bits.tobytes(), np.uint64)
        # Zeros before each word of 64 bits.
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.words).astype(np.int64))]).astype(np.uint32)

    def before(self, high: np.ndarray) -> np.ndarray:
        """The number of keys whose high bits are below each value: the ones before so many zeros."""
        number = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, number, "right") - 1
        rest, zeros, place = number - self.zeros[word], ~self.words[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(zeros & np.uint64((1 << width) - 1)).astype(np.int64)
            after = rest >= here
            rest, place = rest - here * after, place + width * after
            zeros = np.where(after, zeros >> np.uint64(width), zeros)
        return np.where(high > 0, place - number, 0)

    def lows(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        part = self.low[at]
        out = np.zeros(len(part), np.uint64)
        for k in range(self.low_bytes):
            out |= part[:, k].astype(np.uint64) << np.uint64(8 * k)
        return out

    def decode(self) -> np.ndarray:
        bits = self.size + (1 << (KEY_BITS - 8 * self.low_bytes))
        high = np.flatnonzero(np.unpackbits(self.bits, count=bits, bitorder="little")) - np.arange(self.size)
        return high.astype(np.uint64) << np.uint64(8 * self.low_bytes) | self.lows()

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        if not self.size:
            return np.full(len(keys), -1)
        high = (keys >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        wanted = keys & np.uint64((1 << 8 * self.low_bytes) - 1)
        begin, end = self.before(high), self.before(high + 1)
        last = end
        while (begin < end).any():
            middle = (begin + end) // 2
            less = (self.lows(np.minimum(middle, self.size - 1)) < wanted) & (begin < end)
            begin, end = np.where(less, middle + 1, begin), np.where(less | (begin >= end), end, middle)
        at = np.minimum(begin, self.size - 1)
        return np.where((begin < last) & (self.lows(at) == wanted), at, -1)


class Trie:
    """Keys and quantised values in one file, mapped into memory and gone with the object."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.file = tempfile.TemporaryFile()
        coded = encode(keys)
        self.file.write(coded + quantised(counts).tobytes())
        self.file.flush()
        mapped = np.memmap(self.file, np.uint8, "r")
        self.keys, self.codes = Keys(mapped[:len(coded)]), mapped[len(coded):].view(np.uint16)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key's value; 0 if the trie does not have it."""
        at = self.keys.find(keys)
        return np.where(at >= 0, self.codes[np.maximum(at, 0)], 0) if len(self.codes) else np.zeros(len(at), np.uint16)

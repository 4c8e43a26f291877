"""Token ids of whole texts by a ``tokenizers`` file, encoding each distinct piece once per worker.

Byte-pair encoders with word ends never join across white space.  So a text's
ids are those of its white-space separated chunks, and most chunks repeat.  A
chunk of plain letters, digits and punctuation is cut further where the split
pattern always cuts; any other chunk goes whole through the unchanged tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tabspark.llm import wordhash

# Spark runs a worker on each core, so threads of their own would only take memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WORD_END = "</w>"
#: Distinct pieces that an encoder remembers; beyond it, it forgets them all and encodes anew.
MOST_KNOWN = 500_000
BATCH_BYTES = 1_000_000
PIECES_PER_LINE = 64

SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[33:127] = SIGN
_KIND[48:58] = DIGIT
_KIND[65:91] = _KIND[97:123] = LETTER
#: U+00C0 to U+00FF are letters in composed form, but for the two signs checked in ``pieces``.
_KIND[0xC3] = _KIND[0x80:0xC0] = LETTER
_KIND[[ord("'"), ord("<")]] = OTHER  # contractions; special tokens


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent along with the tasks that use it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces to encode, and whether each needs the whole tokenizer."""
    kind = _KIND[data]
    signs = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    kind[signs] = OTHER
    inside = kind != SPACE
    starts, ends = wordhash.spans(inside, offsets)
    others = np.zeros(len(data) + 1, np.int32)
    np.cumsum(kind == OTHER, out=others[1:])
    whole = others[ends] > others[starts]
    level = np.zeros(len(data) + 1, np.int8)
    level[starts[whole]] += 1
    level[ends[whole]] -= 1
    whole = np.cumsum(level[:-1], dtype=np.int8) > 0
    cut = np.zeros(len(data), bool)
    cut[1:] = ~whole[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) & inside[1:]
    cut[starts] = True
    last = np.zeros(len(data), bool)
    last[:-1] = cut[1:] & inside[:-1]
    if len(ends):
        last[ends - 1] = True
    starts = np.flatnonzero(cut)
    return starts, np.flatnonzero(last) + 1, whole[starts]


class Encoder:
    """Ids of texts, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.full.no_padding()
        self.full.no_truncation()
        if self.full.model.end_of_word_suffix != WORD_END:
            raise ValueError("the tokenizer's pieces must end in </w>, or texts can't be encoded by chunks")
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, raw: list[bytes], whole: np.ndarray) -> None:
        plain = [x.decode().lower() for x, w in zip(raw, whole) if not w]
        lines = [" ".join(plain[i:i + PIECES_PER_LINE]) for i in range(0, len(plain), PIECES_PER_LINE)]
        encoded = self.plain.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in encoded for i in line.ids], np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):
            raise ValueError("a plain piece did not come back as one word")
        others = self.full.encode_batch_fast(
            [x.decode() for x, w in zip(raw, whole) if w], add_special_tokens=False)
        more = np.array([i for x in others for i in x.ids], np.uint32)
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(x.ids) for x in others]]).astype(np.int64)
        hashes = np.concatenate([hashes[~whole], hashes[whole]])
        place = np.arange(len(hashes)) + len(self.begin) - 1
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids, more])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.place = np.insert(self.place, at, place[order])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece its place in the table of known pieces, and each text's first piece."""
        starts, ends, whole = pieces(data, offsets)
        found = pa.array(wordhash.hash_spans(data, starts, ends)).dictionary_encode()
        distinct, which = found.dictionary.to_numpy(), found.indices.to_numpy()
        if len(self.known) > MOST_KNOWN:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != distinct
        if new.any():
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            raw, first = data.tobytes(), first[new]
            self._learn(distinct[new], [raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())],
                        whole[first])
            at = np.searchsorted(self.known, distinct)
        return self.place[at][which] if len(which) else np.zeros(0, np.int64), np.searchsorted(starts, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; none for a null."""
        out = [np.zeros(0, np.int64)]
        for _, data, offsets in wordhash.batches(texts, BATCH_BYTES):
            place, first = self.encode(data, offsets)
            total = np.concatenate([[0], np.cumsum(np.diff(self.begin)[place])])
            out.append(np.diff(total[first]))
        return np.concatenate(out)

    def texts_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, data, offsets in wordhash.batches(texts, BATCH_BYTES // 2):
            place, first = self.encode(data, offsets)
            sizes = np.diff(self.begin)[place]
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.begin[place] - total[:-1], sizes) + np.arange(total[-1])]
            for begin, end in zip(total[first[:-1]].tolist(), total[first[1:]].tolist()):
                yield ids[begin:end]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for this tokenizer; it keeps what it has learnt from task to task."""
    return Encoder(definition)

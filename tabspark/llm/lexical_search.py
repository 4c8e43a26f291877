"""Ranked search of a few texts among all documents, without an index.

All terms of the searched items form one Aho-Corasick automaton.  Each term stands between
two blanks in it, so that only whole terms match.  Every worker runs the automaton over
its documents and counts the terms directly.  A first pass adds up the corpus statistics
and a second one scores the documents and keeps each item's best.

Bytes of UTF-8 text are handled as characters of their own: all separators are ASCII, so
the bytes of a term stand together in both the items and the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.llm import wordhash

#: Items are searched in groups whose texts hold at most so many bytes, which bounds what is sent to each task.
GROUP_BYTES = 2_000_000
GROUP_ITEMS = 1_000
BATCH_BYTES = 1_000_000
#: Scores of documents and items that are held at once.
CELLS = 2_000_000

_BLANK = ord(" ")
#: Lower-cases A-Z and turns all separators into blanks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[:128][wordhash.NOT_ALPHANUMERIC[_PLAIN[:128]]] = _BLANK


def terms(text: str | None) -> list[str]:
    """The terms of a text, in the form in which the automaton knows them."""
    return _PLAIN[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode("latin-1").split(" ")


@lru_cache(maxsize=2)
def automaton(words: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds each word between blanks and gives its place in ``words``."""
    found = ahocorasick.Automaton()
    for number, word in enumerate(words):
        found.add_word(f" {word} ", number)
    found.make_automaton()
    return found


def count_terms(texts: pa.Array, words: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of whole texts: first row, terms of each text, and (row, word, times) of the words that stand there."""
    for first, data, offsets in wordhash.batches(texts, BATCH_BYTES):
        data = _PLAIN[data]
        starts, ends = wordhash.spans(data != _BLANK, offsets)
        begins = np.searchsorted(starts, offsets)
        # A blank is put before each text and after the last, so that no term touches the next text's first.
        plain = np.insert(data, offsets, _BLANK).tobytes().decode("latin-1")
        hits = np.fromiter(chain.from_iterable(automaton(words).iter(plain)), np.int64).reshape(-1, 2)
        row = np.searchsorted(offsets + np.arange(len(offsets)), hits[:, 0] - 1, "right") - 1
        keys, times = np.unique(row * len(words) + hits[:, 1], return_counts=True)
        yield first, np.diff(begins), keys // len(words), keys % len(words), times


def item_groups(items: DataFrame) -> Iterator[dict[int, Counter]]:
    """Terms of the items, a bounded group of items at a time; rows with the same item_id are one item."""
    group, size = {}, 0
    rows = items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id")
    for row in rows.toLocalIterator():
        if row.item_id not in group and (size > GROUP_BYTES or len(group) >= GROUP_ITEMS):
            yield group
            group, size = {}, 0
        group.setdefault(row.item_id, Counter()).update(x for x in terms(row.text) if x)
        size += len(row.text or "")
    if group:
        yield group


def best_rows(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, top: int) -> np.ndarray:
    """Places of each item's ``top`` highest scores; equal ones go by doc_id."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < top]


def add_up(cell: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whole-number sums of the values of each cell; halves of the bits are added apart, so that doubles hold them exactly."""
    low, high = (np.bincount(cell, x.astype(np.float64)).astype(np.int64) for x in (value & 0xFFFFFFF, value >> 28))
    return low + (high << 28)


def search_group(docs: DataFrame, group: dict[int, Counter], top: int) -> DataFrame:
    """The best documents of each task for each item of the group: item_id, doc_id, score."""
    words = tuple(sorted(set().union(*group.values())))
    place = {word: i for i, word in enumerate(words)}

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, with_terms, total = np.zeros(len(words), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, word, _ in count_terms(batch["text"], words):
                df += np.bincount(word, minlength=len(words))
                with_terms, total = with_terms + int((sizes > 0).sum()), total + int(sizes.sum())
        numbers = np.concatenate([[-2, -1], np.flatnonzero(df)])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array([with_terms, total, *df[df > 0]], pa.int64())], ["word", "n"])

    sums = dict(docs.select("text").mapInArrow(statistics, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    n_docs, n_terms = sums.get(-2, 0), max(1, sums.get(-1, 0))
    df = np.array([sums.get(i, 0) for i in range(len(words))], np.float64)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    # For each word the items that hold it, and how often.
    ids = pa.array(list(group), pa.int64())
    held = sorted((place[word], i, times) for i, counts in enumerate(group.values()) for word, times in counts.items())
    word_of, item_of, repeats = np.array(held, np.int64).reshape(-1, 3).T
    first = np.searchsorted(word_of, np.arange(len(words) + 1))
    at_once = max(1, CELLS // len(ids))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for batch in (x.slice(at, at_once) for x in batches for at in range(0, len(x), at_once)):
            doc_ids = batch["doc_id"].to_numpy()
            for begin, sizes, row, word, times in count_terms(batch["text"], words):
                m = 25 + 75 * sizes * n_docs // n_terms
                value = weight[word] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
                items = first[word + 1] - first[word]
                at = np.repeat(first[word] - np.cumsum(items) + items, items) + np.arange(items.sum())
                score = add_up(np.repeat(row, items) * len(ids) + item_of[at], np.repeat(value, items) * repeats[at])
                cell = np.flatnonzero(score > 0)
                found = [cell % len(ids), score[cell], doc_ids[begin + cell // len(ids)]]
                found = [np.concatenate(both) for both in zip(best, found)]
                keep = best_rows(*found, top)
                best = [x[keep] for x in found]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])],
                                         ["item_id", "doc_id", "score"])

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(scored, "item_id long, doc_id long, score long"))


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    A term counts the more, the fewer documents hold it, the more often it stands in a document and the
    shorter that is.  Only scores above 0 are returned, and equal ones go by ascending doc_id.  Terms are runs of
    letters and digits, A-Z lower-cased; null texts have none.  Repeated documents are ranked as often as they come.
    Texts with the same item_id are one item, repeated ones count once.  Documents without a doc_id can't be named
    and are left out of the ranking, but count in the statistics.  Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for group in item_groups(items):
        if any(group.values()):
            part = search_group(docs, group, top)
            found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark question."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Ranked search against plain counting, on invented texts."""

import math
import re
from collections import Counter

import numpy as np

from tabspark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or "")]


def ranked(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in terms(text) if c[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_ranks_equal_plain_counting(spark, monkeypatch):
    rng = np.random.default_rng(1)
    words = np.array(["the", "The", "of", "Été", "été", "x9", "9", "naïve", "end", "train", "日本", "a", "an", "ana"])
    text = lambda n: "".join(w + s for w, s in zip(rng.choice(words, n), rng.choice([" ", ", ", "\n", "-", "\x00", "  "], n)))
    docs = [(i, text(int(rng.integers(0, 40)))) for i in range(300)]
    docs += [(300, None), (None, "train train end"), (301, ""), (302, " ... "), (303, "the " * 30_000 + "train"), (7, "train end"), (7, "train end")]
    items = [(i, text(int(rng.integers(1, 9)))) for i in range(12)] + [(20, None), (21, "unknown"), (None, "train the the"), (22, "--")]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*row, "x") for row in items + items[:3]], "item_id long, text string, rank string")
    want = ranked(docs, items, 10)
    for most in (1_000, 4):  # also in several groups of items, a few documents at once
        monkeypatch.setattr(lexical_search, "GROUP_ITEMS", most)
        monkeypatch.setattr(lexical_search, "CELLS", 2000 * most)
        assert sorted((tuple(row) for row in lexical_search.search(frame, asked).select("item_id", "rank", "doc_id", "score").collect()), key=str) == want


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_scores_add_up_beyond_the_range_of_doubles():
    cell, value = np.array([0, 1, 0, 1]), np.array([2**62 - 1, 3, 1, 2**53 + 1])
    assert lexical_search.add_up(cell, value).tolist() == [2**62, 2**53 + 4]

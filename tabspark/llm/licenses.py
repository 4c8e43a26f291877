"""Licence texts in documents, found with a generalised suffix automaton of licence templates.

The automaton accepts every run of words of every template.  Streaming a text
through it gives the matching statistics: for each word, the length of the
longest run ending there that some template has.  Long runs of one template that
stand close together are chained into a span, and the share of the template that
a span covers is its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabspark.llm import wordhash

#: Phrases that name a licence wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of public licence texts and notices, by the label that a match gives.
TEMPLATES = {
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "apache-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "gpl-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "bsd-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "warranty-disclaimer": (
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not "
        "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement."),
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "mit-release": "Released under the MIT License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: A run counts from this many words, runs this close are chained, and a span must cover this share of a template.
LEAST_RUN = 3
MOST_APART = 8
LEAST_SHARE = 0.8

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label:string,first:long,last:long,share:double>>")


class SuffixAutomaton:
    """All runs of words of several templates in one automaton.

    ``places`` holds for each state the templates that its runs occur in, with the
    position after one occurrence in each.
    """

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(templates):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].setdefault(number, position + 1)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for number, position in self.places[state].items():
                self.places[self.link[state]].setdefault(number, position)

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state that ``word`` leads to from ``parent``, with no longer runs than that."""
        state = self.next[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        copy = self._state(self.length[parent] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and template spans in the words of texts."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        hashes = lambda text: [wordhash.hash_text(w) for w in _WORD.findall(text.lower())]
        self.phrases = [(hashes(phrase), label) for phrase, label in phrases.items()]
        self.labels, texts = list(templates), [hashes(text) for text in templates.values()]
        self.sizes = [len(words) for words in texts]
        self.automaton = SuffixAutomaton(texts)
        self.vocabulary = np.array(sorted({w for words in texts for w in words}), np.uint64)

    def base(self, words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the phrases in the words of all texts, and which phrase stands there."""
        at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, (phrase, _) in enumerate(self.phrases):
            found = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
            for k, word in enumerate(phrase[1:], 1):
                found = found[(words[found + k] == np.uint64(word)) & (text_of[found + k] == text_of[found])]
            at.append(found)
            which.append(np.full(len(found), number))
        at, which = np.concatenate(at), np.concatenate(which)
        order = np.argsort(at, kind="stable")
        return at[order], which[order]

    def runs(self, words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of template words long enough for a match; all other words end every run."""
        near = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(near, len(self.vocabulary) - 1)] == words
        begin = known.copy()
        begin[1:] &= ~known[:-1] | (text_of[1:] != text_of[:-1])
        end = known.copy()
        end[:-1] &= ~known[1:] | (text_of[1:] != text_of[:-1])
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        long = end - begin >= LEAST_RUN
        yield from zip(begin[long].tolist(), end[long].tolist())

    def matches(self, words: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(template, first word, end, position in the template) of the longest runs in a stretch."""
        steps = [*self.automaton.statistics(words[begin:end].tolist()), (0, 0)]
        for k in range(end - begin):
            state, length = steps[k]
            if length >= LEAST_RUN and steps[k + 1][1] <= length:
                for template, position in self.automaton.places[state].items():
                    yield template, begin + k + 1 - length, begin + k + 1, position - length

    def spans(self, found: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain the runs of each template, in order and close together, into covered spans."""
        out, chains = [], {}
        for template, first, end, position in sorted(found, key=lambda x: (x[0], x[1], -x[2])):
            chain = chains.get(template)
            if chain and first <= chain[1] + MOST_APART and position >= chain[2] - MOST_APART and end > chain[1]:
                chain[3] += end - max(first, chain[1])
                chain[1:3] = end, position + end - first
            else:
                if chain:
                    out.append((template, *chain))
                chains[template] = [first, end, position + end - first, end - first]
        out += [(template, *chain) for template, chain in chains.items()]
        return [(self.labels[t], first, end - 1, min(1.0, covered / self.sizes[t])) for t, first, end, _, covered in out]


@lru_cache(maxsize=1)
def scanner(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases), dict(templates))


def scan_licenses(df: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """One row for each row of ``df`` (``doc_id``, ``text``): phrases, labels and the template spans found.

    ``first_word`` and ``last_word`` are null without a phrase, and labels are then
    empty text.  ``score`` is the largest share of a template that a span covers, and
    1 if a phrase names a licence.  A null text has no words.  Repeated rows come back as often.
    """
    settings = tuple(phrases.items()), tuple(templates.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scanner(*settings)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = []
            for row, data, offsets in wordhash.batches(batch["text"]):
                words, first = wordhash.words(data, offsets, wordhash.NOT_ALPHANUMERIC)
                sizes = np.diff(first)
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                base: dict[int, list[tuple[int, int]]] = {}
                for at, phrase in zip(*(x.tolist() for x in own.base(words, text_of))):
                    base.setdefault(int(text_of[at]), []).append((at, phrase))
                found: dict[int, list] = {}
                for begin, end in own.runs(words, text_of):
                    found.setdefault(int(text_of[begin]), []).extend(own.matches(words, begin, end))
                for k, size in enumerate(sizes.tolist()):
                    places, start = base.get(k, []), int(first[k])
                    spans = [(label, a - start, b - start, share) for label, a, b, share in own.spans(found.get(k, []))
                             if share >= LEAST_SHARE]
                    named = {own.phrases[phrase][1] for _, phrase in places}
                    rows.append({
                        "doc_id": ids[row + k], "n_words": size, "n_base": len(places),
                        "first_word": places[0][0] - start if places else None,
                        "last_word": places[-1][0] - start if places else None,
                        "base_labels": ",".join(sorted(named)),
                        "labels": ",".join(sorted(named | {s[0] for s in spans})),
                        "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
                        "spans": [dict(zip(("label", "first", "last", "share"), s)) for s in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return df.select(df["doc_id"].cast("long"), "text").mapInArrow(scan, SCHEMA)


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                  ("share", pa.float64())])))])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and template spans of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))

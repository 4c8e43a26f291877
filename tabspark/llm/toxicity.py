"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram of a labelled text counts once, and equal texts with the same label are one.
An n-gram's log-count ratio says how much likelier toxic texts have it.  Every n-gram
that stands in enough texts is a feature with its ratio as value, and a ridge logistic
regression weighs them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import wordhash
from tabspark.llm.near_duplicates import few
from tabspark.llm.staging import Staged

ORDERS = (4, 5)
#: An n-gram is a feature if it stands in at least so many different labelled texts.
LEAST_TEXTS = 4
#: The model is fitted on about so many bytes of labelled texts at most, drawn by a hash of the text.
MOST_BYTES = 10_000_000
RIDGE = 0.03
SMOOTHING = 300.0
#: N-grams that the regression handles at once.
BLOCK_GRAMS = 1_000_000

_PLACES = wordhash.multiplier(np.arange(16))
_GRAM_BITS = np.uint64(48)
_GRAM = np.uint64(2**48 - 1)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, n-gram) pairs of a batch, sorted; A-Z are lower-cased, and an n-gram is a 48-bit hash."""
    data = wordhash._LOWER[data]
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    text_of = (np.searchsorted(offsets, letters, "right") - 1).astype(np.uint64) << _GRAM_BITS
    ends = np.append(letters[1:], len(data))
    code = wordhash.BYTE_CODES[data[letters]]
    for place in range(1, 4):  # the other bytes of a longer character
        more = np.flatnonzero(letters + place < ends)
        code[more] += wordhash.BYTE_CODES[data[letters[more] + place]] * _PLACES[place]
    found = []
    for order in ORDERS:
        number = max(0, len(letters) - order + 1)
        same = text_of[:number] == text_of[order - 1:order - 1 + number]
        hashed = wordhash.mix(sum(code[k:k + number] * _PLACES[k + 4] for k in range(order)))
        found.append((text_of[:number] | hashed >> np.uint64(16))[same])
    pairs = np.concatenate(found)
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return (pairs >> _GRAM_BITS).astype(np.int64), pairs & _GRAM


@dataclass
class Model:
    """``grams`` are the sorted features; ``weights`` already hold the log-count ratios."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, place of the n-gram) pairs of a batch, sorted by text."""
        text_of, gram = ngrams(data, offsets)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        known = self.grams[at] == gram if len(self.grams) else np.zeros(len(gram), bool)
        return text_of[known], at[known]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_of, at = self.features(data, offsets)
        total = self.bias + np.bincount(text_of, self.weights[at], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that have each n-gram, by label, summed over the task's rows."""
    grams, counts = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]

    def merge() -> None:
        every, which = np.unique(np.concatenate(grams), return_inverse=True)
        summed = np.stack([np.bincount(which, x, len(every)) for x in np.concatenate(counts, axis=1)]).astype(np.int64)
        grams[:], counts[:] = [every], [summed]

    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for row, data, offsets in wordhash.batches(batch["text"]):
            text_of, gram = ngrams(data, offsets)
            label = toxic[row + text_of]
            grams.append(gram)
            counts.append(np.stack([label == 0, label == 1]).astype(np.int64))
            merge()
    yield pa.RecordBatch.from_arrays([pa.array(grams[0].view(np.int64)), *[pa.array(x) for x in counts[0]]], ["gram", "clean", "toxic"])


def minimise(slope_at: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 60, memory: int = 5) -> np.ndarray:
    """The least point of a smooth convex function by limited-memory quasi-Newton steps."""
    x, (value, slope) = start, slope_at(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, factors = -slope, []
        for moved, bent in reversed(past):
            factors.append(moved @ direction / (moved @ bent))
            direction = direction - factors[-1] * bent
        if past:
            direction = direction * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]))
        else:
            direction = direction / max(1.0, np.abs(slope).sum())
        for (moved, bent), factor in zip(past, reversed(factors)):
            direction = direction + (factor - bent @ direction / (moved @ bent)) * moved
        length, fall = 1.0, slope @ direction
        while True:
            new = x + length * direction
            new_value, new_slope = slope_at(new)
            if new_value <= value + 1e-4 * length * fall or length < 1e-8:
                break
            length /= 2
        moved, bent = new - x, new_slope - slope
        done = value - new_value < 1e-6 * max(1.0, abs(value))
        x, value, slope = new, new_value, new_slope
        if done:
            break
        if moved @ bent > 0:
            past = [*past[1 - memory:], (moved, bent)]
    return x


def logistic(sizes: np.ndarray, at: np.ndarray, scale: np.ndarray, y: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression.

    Row i has the next ``sizes[i]`` features of ``at``, each with its value in ``scale``.
    Rows are taken a block at a time, so that only the features themselves are held.
    """
    ends = np.cumsum(sizes)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(at), BLOCK_GRAMS)), len(sizes)))
    blocks = [(a, b) for a, b in zip(np.append(0, cuts[:-1]), cuts) if b > a]

    def slope_at(w: np.ndarray) -> tuple[float, np.ndarray]:
        value, slope, scaled = ridge / 2 * (w[:-1] @ w[:-1]), np.append(ridge * w[:-1], 0.0), w[:-1] * scale
        for first, last in blocks:
            here, row = at[ends[first] - sizes[first]:ends[last - 1]], np.repeat(np.arange(last - first), sizes[first:last])
            odds = w[-1] + np.bincount(row, scaled[here], last - first)
            value += (np.logaddexp(0, odds) - y[first:last] * odds).sum()
            residual = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y[first:last]
            slope[:-1] += np.bincount(here, residual[row], len(scale)) * scale
            slope[-1] += residual.sum()
        return value, slope

    w = minimise(slope_at, np.zeros(len(scale) + 1))
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, most_bytes: int = MOST_BYTES) -> Model:
    """Fit on rows with ``text`` and ``toxic`` (0 or 1; others are left out).

    Without rows of both labels every text gets the share of toxic rows, or 0.5.
    """
    staged = Staged(labelled.sparkSession, "toxicity")
    whole = F.coalesce("text", F.lit(""))
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select(whole.alias("text"), F.col("toxic").cast("int"), F.xxhash64(whole).alias("_hash"))
    different = labelled.select("toxic", "_hash", F.octet_length("text").alias("bytes")).distinct()
    totals = {row["toxic"]: row for row in different.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).collect()}
    if len(totals) < 2:
        rate = 0.99 if 1 in totals else 0.01 if totals else 0.5
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    share = min(1.0, most_bytes / max(1, sum(row["bytes"] for row in totals.values())))
    sample = staged.write(labelled.where(F.pmod("_hash", F.lit(1_000_003)) < share * 1_000_003)
                          .dropDuplicates(["_hash", "toxic"]).select("text", "toxic"), "sample")
    counted = (sample.mapInArrow(count_grams, "gram long, clean long, toxic long").groupBy("gram")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
               .orderBy("gram").toArrow())
    grams, clean, toxic = (counted[c].to_numpy() for c in ("gram", "clean", "toxic"))
    sizes = {label: row["n"] * share for label, row in totals.items()}
    # Smoothed towards the share of each label, so that rare n-grams, which tell little, have ratios near 0.
    every = sizes[0] + sizes[1]
    ratio = np.log((toxic + SMOOTHING * sizes[1] / every) / sizes[1]) - np.log((clean + SMOOTHING * sizes[0] / every) / sizes[0])
    features = Model(grams.view(np.uint64), ratio, 0.0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in wordhash.batches(batch["text"]):
                text_of, at = features.features(data, offsets)
                ends = np.searchsorted(text_of, np.arange(len(offsets)))
                at = at.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(row, len(offsets) - 1), pa.array([at[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["toxic", "at"])

    found = sample.mapInArrow(rows, "toxic int, at binary").toArrow()
    numbers = np.array([len(x.as_buffer()) // 4 for x in found["at"]], np.int64)
    at, y = np.empty(numbers.sum(), np.int32), found["toxic"].to_numpy()
    for start, number, row in zip(np.cumsum(numbers) - numbers, numbers, found["at"]):
        at[start:start + number] = np.frombuffer(row.as_buffer(), np.int32)
    del counted, found, clean, toxic
    pa.default_memory_pool().release_unused()
    weights, bias = logistic(numbers, at, ratio, y, RIDGE)
    return Model(features.grams, weights * ratio, bias)


def score(df: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row.  Null and empty texts get the score of a text without features."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)] + [model.score(data, offsets) for _, data, offsets in wordhash.batches(batch["text"])]
            columns = [batch[c] for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))],
                                             [c for c in batch.schema.names if c != "text"] + ["score"])

    return df.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def trained(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that are not held out."""
    known = few(labels.where(~held_out()).select("doc_id", "toxic"))
    return fit(documents.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, scored by a model of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = trained(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

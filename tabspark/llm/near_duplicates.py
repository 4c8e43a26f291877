"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates.  In each round every shingle of a
text is hashed into one of them, and the smallest value of the earliest round
stays.  A text whose coordinates are all filled is done; after as many rounds as
there are coordinates, each further round fills one for certain.  Two sketches
agree in a coordinate with the probability of their texts' Jaccard similarity.

Texts with equal sets of shingles form one class before anything is compared.
Classes that agree in a whole band of coordinates are candidates, and links
between them are confirmed on full sets.  Large groups of copies take a number of
comparisons in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.llm import wordhash
from tabspark.llm.components import components
from tabspark.llm.staging import Staged

SHINGLE_WORDS = 5
#: Per cent of the union of two sets that must be shared.
LEAST_SHARED = 75
#: A pair at the threshold is missed by all bands with a probability of (1 - 0.75**6)**50, or 6 in 100,000.
BAND_COORDINATES = 6
BANDS = 50
#: Tables of up to this many bytes are sent to every executor; larger ones are joined by a shuffle.
MOST_SENT = 16_000_000

_HASH_BITS = np.uint64(48)
_EMPTY = np.uint64(2**64 - 1)
#: A set is also described by how often, odd or even, its shingles fall on each bit of this many 64-bit words.
PARITY_WORDS = 8
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash binary, bands array<long>"
SET_SCHEMA = "doc_id long, shingles binary, parity array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 48-bit hashes, and where each text's begin.

    A text of fewer than five words has one shingle, and one without words has none.
    """
    words, first = wordhash.words(data, offsets)
    sizes = np.diff(first)
    number = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE_WORDS + 1), 0)
    text_of = np.repeat(np.arange(len(sizes)), number)
    at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(first[:-1], number)
    end = np.repeat(first[1:], number)
    words = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    shingles = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = wordhash.mix(shingles + np.where(at + k < end, words[at + k], np.uint64(0)) + np.uint64(k + 1))
    keys = (text_of.astype(np.uint64) << _HASH_BITS) | (shingles >> np.uint64(64 - 48))
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << _HASH_BITS)
    return keys & np.uint64((1 << 48) - 1), starts


def sketches(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates for each set; those of an empty set stay empty."""
    numbers = np.diff(starts)
    out = np.full((len(numbers), size), _EMPTY)
    flat = out.ravel()
    text_of = np.repeat(np.arange(len(numbers)), numbers)
    for step in range(2 * size):
        if not len(shingles):
            break
        hashed = wordhash.mix(shingles + np.uint64((step + 1) * wordhash.BASE % 2**64))
        if step < size:
            coordinate = ((hashed >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        else:
            coordinate = step - size
        np.minimum.at(flat, text_of * size + coordinate,
                      (np.uint64(step) << np.uint64(50)) | (hashed & np.uint64((1 << 50) - 1)))
        open_texts = (out == _EMPTY).any(axis=1) if step < 8 or step % 8 == 0 or step >= size else None
        if open_texts is not None:
            going = open_texts[text_of]
            shingles, text_of = shingles[going], text_of[going]
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in wordhash.batches(batch["text"]):
            shingles, starts = shingle_sets(data, offsets)
            numbers = np.diff(starts)
            sums = []
            for seed in (1, 2):
                total = np.zeros(len(shingles) + 1, np.uint64)
                np.cumsum(wordhash.mix(shingles * np.uint64(2) + np.uint64(seed)), out=total[1:])
                sums.append(total[starts[1:]] - total[starts[:-1]])
            bands = np.zeros((len(numbers), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            coordinates = sketches(shingles, starts, BANDS * BAND_COORDINATES).reshape(len(numbers), BANDS, BAND_COORDINATES)
            for k in range(BAND_COORDINATES):
                bands = wordhash.mix(bands + coordinates[:, :, k])
            hashes = np.stack(sums, axis=1).tobytes()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(row, len(numbers)), pa.array(numbers, pa.int64()),
                pa.array([hashes[i:i + 16] if n else None for i, n in zip(range(0, len(hashes), 16), numbers)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
            ], ["doc_id", "n_shingles", "set_hash", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in wordhash.batches(batch["text"]):
            shingles, starts = shingle_sets(data, offsets)
            sets = [shingles[a:b] for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, len(sets)), pa.array([x.tobytes() for x in sets], pa.binary()),
                 pa.array([parity(x) for x in sets], pa.list_(pa.int64()))], ["doc_id", "shingles", "parity"])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Two sets differ in at least as many shingles as these bits differ."""
    bits = PARITY_WORDS * 64
    at = (wordhash.mix(shingles) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that share enough of their full sets."""
    for batch in batches:
        kept = []
        for a, b in zip(batch["set_a"], batch["set_b"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            kept.append(100 * shared >= LEAST_SHARED * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))
        wordhash.let_go()


def few(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to every executor only if it is small.  It is read for that, so store it first."""
    widths = [F.coalesce(F.octet_length(c), F.lit(0)) if kind in ("string", "binary")
              else F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) if kind.startswith(("array", "struct", "map"))
              else F.lit(8) for c, kind in df.dtypes]
    size = df.limit(MOST_SENT // 8 + 1).agg(F.sum(sum(widths))).first()[0]
    return F.broadcast(df) if (size or 0) <= MOST_SENT else df


def near_duplicates(df: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``df`` (``doc_id``, ``text``).

    ``component_id`` is the least doc_id that links of at least 75 % similarity reach;
    the row that bears it is kept.  Rows without words are linked with nothing.
    Rows that repeat a doc_id count as one document.  Other columns are ignored.
    """
    staged = Staged(df.sparkSession, "near-duplicates")
    texts = df.select(F.col("doc_id").cast("long"), "text")
    rows = staged.write(texts.mapInArrow(sketch, SKETCH_SCHEMA), "sketches")
    classes = staged.write(rows.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("class")), "classes")
    first = classes.select("set_hash", F.col("class").alias("doc_id"))
    banded = rows.join(first, ["set_hash", "doc_id"]).select(
        F.explode("bands").alias("bucket"), F.col("doc_id").alias("class"), F.col("n_shingles").alias("size"))
    shared = (banded.groupBy("bucket").agg(F.min("class").alias("_a"), F.max("class").alias("_b"))
              .where("_a < _b").select("bucket"))
    shared = staged.write(shared, "buckets")
    members = staged.write(banded.join(few(shared), "bucket").distinct(), "members")
    candidates = staged.write(members.select(F.col("class").alias("doc_id")).distinct(), "candidates")
    sets = staged.write(texts.join(few(candidates), "doc_id").mapInArrow(full_sets, SET_SCHEMA)
                        .dropDuplicates(["doc_id"]), "sets")
    labels = compare(staged, members, sets)
    label = F.coalesce("label", "class", "doc_id")
    return (rows.join(classes, "set_hash", "left").join(few(labels.withColumnRenamed("node", "class")), "class", "left")
            .select("doc_id", "n_shingles", label.alias("component_id"), (F.col("doc_id") == label).alias("kept")))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long"))


def alike(size: str, other: str) -> Column:
    """Whether sets of these sizes can share enough."""
    return 100 * F.least(size, other) >= LEAST_SHARED * F.greatest(size, other)


def least_shared(size: Column, other: Column) -> Column:
    """How many shingles sets of these sizes share at least when they are alike enough."""
    return F.ceil((size + other) * LEAST_SHARED / (100 + LEAST_SHARED))


def close() -> Column:
    """Whether the parity bits leave it possible that two sets share enough; true of all pairs that do."""
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_WORDS))
    return differing * (100 + LEAST_SHARED) <= (F.col("size") + F.col("other")) * (100 - LEAST_SHARED)


def compare(staged: Staged, members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, label) of linked classes.

    First all members of a bucket are compared with one of them, which connects
    most groups of copies.  Where a bucket still holds unconnected classes, a link
    between two of them needs a shared shingle among the rarest quarter of each
    set.  So passages that many texts share bring no pairs about, and nothing is lost.
    Parity bits rule out most pairs around a large group of copies before they leave the join.
    """
    pivots = (members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("class").alias("order"), "class", "size")).alias("top"))
              .select("bucket", F.col("top.class").alias("b"), F.col("top.size").alias("other")))
    pairs = members.join(pivots, "bucket").where((F.col("class") != F.col("b")) & alike("size", "other"))
    links = staged.write(confirmed(pairs.select(F.col("class").alias("a"), "b"), sets), "pivot-links")
    labels = components(staged, links, "first")
    labelled = members.join(few(labels), members["class"] == labels["node"], "left").withColumn("label", F.coalesce("label", "class"))
    apart = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = staged.write(labelled.join(apart.select("bucket"), "bucket", "left_semi").select("class", "size", "label").distinct(), "left")
    rare = staged.write(rare_shingles(left, sets), "rare")
    counted = rare.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max_by("label", "count").alias("top"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    marked = staged.write(rare.join(counted, "shingle").withColumn("minor", F.col("label") != F.col("top"))
                          .join(sets.select(F.col("doc_id").alias("class"), "parity"), "class")
                          .select("shingle", "class", "size", "label", "place", "minor", "parity"), "marked")
    # The smaller of two sets has its first shared shingle among still fewer of its rarest ones.
    small = marked.where(F.col("place") <= F.col("size") - least_shared(F.col("size"), F.col("size")) + 1)
    large = marked.select("shingle", F.col("class").alias("b"), F.col("size").alias("other"), F.col("label").alias("other_label"),
                          F.col("place").alias("other_place"), F.col("minor").alias("other_minor"),
                          F.col("parity").alias("other_parity"))
    shared = least_shared(F.col("size"), F.col("other"))
    fits = ((F.col("size") <= F.col("other")) & (F.col("label") != F.col("other_label")) & alike("size", "other")
            & (F.col("place") <= F.col("size") - shared + 1) & (F.col("other_place") <= F.col("other") - shared + 1) & close())
    # Of two classes with different labels at least one does not bear the commonest label of the shingle.
    pairs = (small.where("minor").join(large, "shingle").where(fits)
             .union(small.where("not minor").join(large.where("other_minor"), "shingle").where(fits)))
    more = staged.write(confirmed(pairs.select(F.col("class").alias("a"), "b"), sets), "rare-links")
    known = labels.where("node != label").select(F.col("node").alias("a"), F.col("label").alias("b"))
    return components(staged, known.union(more), "last")


def rare_shingles(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """For each class the rarest shingles, one more than may be missing from a set that is alike enough."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, shingles in enumerate(batch["shingles"]):
                own = pa.array(np.frombuffer(shingles.as_buffer(), np.int64))
                same = [pa.repeat(batch[c][k], len(own)) for c in ("class", "size", "label")]
                yield pa.RecordBatch.from_arrays([*same, own], ["class", "size", "label", "shingle"])
            wordhash.let_go()

    every = (sets.withColumnRenamed("doc_id", "class").join(few(classes), "class").select("class", "size", "label", "shingles")
             .mapInArrow(spread, "class long, size long, label long, shingle long"))
    every = every.join(every.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")), "shingle")
    place = F.row_number().over(Window.partitionBy("class").orderBy("texts", "shingle"))
    enough = F.col("size") - F.ceil(F.col("size") * LEAST_SHARED / 100) + 1
    return every.withColumn("place", place).where(F.col("place") <= enough).drop("texts")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

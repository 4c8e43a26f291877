"""Scores of texts by a word-pair language model that is learnt from the same corpus.

Neither the counts nor the model fit one machine at scale, so texts and model
meet in exchanges.  Texts are stored as blocks of word numbers.  Each block asks
every shard of the model once for its distinct words, then for its distinct word
pairs, and adds its own counts to the request.  A shard sums the counts of all
blocks, builds its part of the trie and answers in the order asked.  A very common word
or pair is one key per block, whatever its share of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import wordhash
from tabspark.llm.ngram_trie import KEY_BITS, LEVELS, Keys, Trie, encode
from tabspark.llm.staging import Staged

BLOCK_WORDS = 1_000_000
#: Blocks whose requests come to one shard's worth of keys.
BLOCKS_PER_SHARD = 3
LEAST_SHARDS = 32
END = np.uint64(wordhash.hash_text("\x00end"))
BEGIN = np.uint64(wordhash.hash_text("\x00begin"))
#: Stands for a null doc_id inside a block.
NO_ID = -2**63
#: Added to the count of every word, known or not.
ADDED = 0.1

BLOCK_SCHEMA = ("block long, doc_ids binary, sizes binary, held_out binary, words binary, stream binary, "
                "train_tokens long, train_texts long")
REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
ANSWER_SCHEMA = "block long, shard long, answer binary"
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into the sorted distinct words of their block, each text closed by the end token."""
    waiting: list[tuple] = []
    numbers = count(TaskContext.get().partitionId() << 32)

    def block() -> pa.RecordBatch:
        ids, held, sizes, words = (np.concatenate(x) for x in zip(*waiting))
        number = next(numbers)
        distinct, stream = np.unique(words, return_inverse=True)
        trained = np.repeat(~held, sizes)
        waiting.clear()
        row = [number, ids.tobytes(), sizes.tobytes(), held.tobytes(), distinct.tobytes(),
               stream.astype(np.uint32).tobytes(), int(trained.sum()), int((~held).sum())]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row],
                                          [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    for batch in batches:
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        held = batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        for row, data, offsets in wordhash.batches(batch["text"]):
            words, first = wordhash.words(data, offsets)
            here = slice(row, row + len(first) - 1)
            waiting.append((ids[here], held[here], np.diff(first) + 1, np.insert(words, first[1:], END)))
            if sum(len(x[3]) for x in waiting) >= BLOCK_WORDS:
                yield block()
    if waiting:
        yield block()


def read_block(row: dict) -> tuple[np.ndarray, ...]:
    """Sizes of the texts, which are held out, distinct words, and each token's word and the one before it."""
    sizes, held = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["held_out"], bool)
    words, stream = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["stream"], np.uint32).astype(np.int64)
    before = np.empty_like(stream)
    before[1:] = stream[:-1]
    before[np.cumsum(sizes) - sizes] = len(words)  # the begin of a text
    return sizes, held, words, stream, before


def pairs(words: np.ndarray, stream: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a block (word before * number of words + word), and each token's pair."""
    return np.unique(before * len(words) + stream, return_inverse=True)


def pair_keys(words: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 48-bit key of each pair, context above successor, and a hash that deals pairs to shards."""
    before, after = np.divmod(distinct, len(words))
    before, after = np.append(words, BEGIN)[before], words[after]
    key = (before >> np.uint64(40)) << np.uint64(24) | after >> np.uint64(40)
    return key, wordhash.mix(before * np.uint64(3) + after)


def dealt(keys: np.ndarray, hashes: np.ndarray, shards: int) -> list[np.ndarray]:
    """For each shard the positions of its keys, in the order of the keys."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((keys, shard))
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards)))


def ask(shards: int, of_pairs: bool) -> Callable:
    """Requests of each block: its distinct keys and how often its training texts have them."""

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes, held, words, which, before = read_block(row)
            keys = hashes = words
            if of_pairs:
                distinct, which = pairs(words, which, before)
                keys, hashes = pair_keys(words, distinct)
            counts = np.bincount(which[np.repeat(~held, sizes)], minlength=len(keys)).astype(np.uint32)
            out = []
            for shard, at in enumerate(dealt(keys, hashes, shards)):
                if len(at):
                    # Pairs of one block whose keys are equal are asked as one.
                    own, first = np.unique(keys[at], return_index=True)
                    out.append((shard, row["block"], encode(own) if of_pairs else own.tobytes(),
                                np.add.reduceat(counts[at], first).astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["shard", "block", "keys", "counts"])
            wordhash.let_go()

    return requests


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, which = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(which, np.concatenate(counts), len(every)).astype(np.int64)


def answer_words(table: pa.Table) -> pa.Table:
    """Counts of the words asked; block -1 gets how many words of the shard have each count."""
    wordhash.let_go()
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    every, total = _summed(keys, [np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    answers = [total[np.searchsorted(every, k)].tobytes() for k in keys]
    shard = table["shard"][0].as_py()
    spread = np.stack(np.unique(total[total > 0], return_counts=True)).astype(np.int64)
    return pa.table({"block": pa.array([*table["block"].to_pylist(), -1], pa.int64()),
                     "shard": pa.array([shard] * (len(answers) + 1), pa.int64()),
                     "answer": pa.array([*answers, spread.tobytes()], pa.binary())})


def answer_pairs(table: pa.Table) -> pa.Table:
    """Quantised counts of the pairs asked, looked up in the shard's trie of the pairs in training texts."""
    wordhash.let_go()
    keys = [Keys(np.frombuffer(x, np.uint8)).decode() for x in table["keys"].to_pylist()]
    every, total = _summed(keys, [np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    trie = Trie(every[total > 0], total[total > 0])
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "answer": pa.array([trie.look_up(k).tobytes() for k in keys], pa.binary())})


def novelty(counts: np.ndarray, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely the next word is new after 1, 2, 4, ... words, from the counts of all words."""
    share = counts / max(1, (counts * types).sum())
    seen = 2.0 ** np.arange(48)
    new = np.array([(types * share * np.exp(n * np.log1p(-np.minimum(share, 1 - 1e-12)))).sum() for n in seen])
    return np.log2(seen), np.clip(new, 1e-3, 0.999)


def scored(shards: int, tokens: int, texts: int, types: int, new: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Scores of a block's texts from its stream and the answers to both requests."""

    def score(table: pa.Table) -> pa.Table:
        wordhash.let_go()
        rows = table.to_pylist()
        row = next(x for x in rows if x["kind"] == "block")
        answers = {kind: {x["shard"]: x["answer"] for x in rows if x["kind"] == kind} for kind in ("word", "pair")}
        sizes, held, words, stream, before = read_block(row)
        known = np.zeros(len(words))
        for shard, at in enumerate(dealt(words, words, shards)):
            if len(at):
                known[at] = np.frombuffer(answers["word"][shard], np.int64)
        distinct, which = pairs(words, stream, before)
        keys, hashes = pair_keys(words, distinct)
        together = np.zeros(len(distinct))
        for shard, at in enumerate(dealt(keys, hashes, shards)):
            if len(at):
                own, back = np.unique(keys[at], return_inverse=True)
                together[at] = LEVELS[np.frombuffer(answers["pair"][shard], np.uint16)][back]
        alone = (known + ADDED) / (tokens + ADDED * (types + 1))
        context, word = np.divmod(distinct, len(words))
        seen = np.append(known, texts)[context]
        back_off = np.where(seen > 0, np.interp(np.log2(np.maximum(seen, 1)), *new), 1.0)
        follows = (1 - back_off) * np.minimum(1, together / np.maximum(seen, 1)) + back_off * alone[word]
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(row["doc_ids"], np.int64)
        total = lambda values: np.add.reduceat(values, starts)
        return pa.table([
            pa.array(ids, mask=ids == NO_ID), pa.array(held), pa.array(sizes),
            pa.array(total((known > 0).astype(np.int64)[stream])), pa.array(np.full(len(sizes), tokens)),
            pa.array(total(np.log10(alone)[stream])), pa.array(total(np.log10(follows)[which]))],
            names=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])

    return score


def score_texts(df: DataFrame) -> DataFrame:
    """Score the rows of ``df`` (``doc_id``, ``text``, ``held_out``), learning from those not held out.

    A null or empty text is the end token alone.  Repeated rows count and come back as
    often.  Without training rows every word is unknown, and no rows give no scores.
    """
    spark = df.sparkSession
    staged = Staged(spark, "language-model")
    rows = df.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = staged.write(rows.mapInArrow(store_blocks, BLOCK_SCHEMA), "blocks")
    size = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("train_tokens"), F.lit(0)),
                      F.coalesce(F.sum("train_texts"), F.lit(0))).first()
    shards, tokens, texts = max(LEAST_SHARDS, size[0] // BLOCKS_PER_SHARD), size[1], size[2]
    spread_out = blocks.select("block", "sizes", "held_out", "words", "stream")
    words = staged.write(spread_out.mapInArrow(ask(shards, False), REQUEST_SCHEMA)
                         .groupBy("shard").applyInArrow(answer_words, ANSWER_SCHEMA), "words")
    found = staged.write(spread_out.mapInArrow(ask(shards, True), REQUEST_SCHEMA)
                         .groupBy("shard").applyInArrow(answer_pairs, ANSWER_SCHEMA), "pairs")
    spread: dict[int, int] = {}
    for row in words.where("block = -1").select("answer").toLocalIterator():
        for times, number in np.frombuffer(row["answer"], np.int64).reshape(2, -1).T.tolist():
            spread[times] = spread.get(times, 0) + number
    counts, types = np.array(list(spread), float), np.array(list(spread.values()), float)
    every = (blocks.select(F.lit("block").alias("kind"), "*")
             .unionByName(words.where("block <> -1").withColumn("kind", F.lit("word")), allowMissingColumns=True)
             .unionByName(found.withColumn("kind", F.lit("pair")), allowMissingColumns=True))
    model = scored(shards, tokens, texts, int(types.sum()), novelty(counts, types))
    return every.groupBy("block").applyInArrow(model, SCORE_SCHEMA)


def document_scores(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """Score every document with a model of those whose hash is not in the first of the ``folds``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out.alias("held_out")))

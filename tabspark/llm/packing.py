"""Best-fit packing of documents into sequences of a fixed number of tokens.

Pieces and gaps are whole numbers of tokens, so there are at most ``capacity``
classes of each.  The packing goes class by class, from the longest pieces down.
In one superstep all pieces of a length look up the smallest gap that takes
them.  Conflicts are resolved by rank: the k-th piece takes the k-th place.  Then
the gaps are updated and the next length follows.  The supersteps need only the
number of pieces of each length; Spark ranks the pieces and puts them in place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged, with_rank
from tabspark.llm.tokenizing import encoder, tokenizer_file

#: Ends every document.
SEPARATOR = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"
PLAN_SCHEMA = "length int, _first long, _end long, _each long, _sequence long, _offset long"


def document_pieces(df: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Tokenise ``text`` and cut only documents longer than ``capacity``.  A null text is an empty one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(definition).texts_ids(batch["text"])):
                ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first rank, end rank, each, sequence, offset).

    The pieces from the first rank on go to consecutive sequences, ``each`` to a
    sequence, starting at ``sequence`` and at ``offset`` within each of them.
    """
    gaps: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, pieces = 0, counts[length]
        while rank < pieces:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first = capacity, sequences
                number = -(-(pieces - rank) // (capacity // length))
                sequences += number
            each = gap // length
            placed = min(pieces - rank, number * each)
            full, rest = divmod(placed, each)
            plan.append((length, rank, rank + placed, each, first, capacity - gap))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, int(rest > 0))
            leave(gap, first + full + (rest > 0), number - full - (rest > 0))
            rank += placed
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Offsets are gapless from 0 in each sequence.  Ties go by the order of the stored
    rows; repeated rows are packed as often as they come; no rows give no sequences.
    """
    spark = pieces.sparkSession
    staged = Staged(spark, "packing")
    ranked = with_rank(staged, pieces, "length", "pieces")
    counts = spark.read.parquet(staged.paths["pieces"]).groupBy("length").count().collect()
    plan = spark.createDataFrame(best_fit({row["length"]: row["count"] for row in counts}, capacity), PLAN_SCHEMA)
    place = F.col("rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), "length").where((place >= 0) & (F.col("rank") < F.col("_end")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each")))
            .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length"))
            .drop("rank", "_first", "_end", "_each", "_sequence", "_offset"))


def packed_documents(spark: SparkSession, folder: str, capacity: int = 2048, tokenizer: str = "word_bpe_49k.json",
                     tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens, one row for each piece."""
    return pack_table(spark.read.parquet(f"{folder}/documents.parquet"), capacity, tokenizer, tokenizers)


def pack_table(documents: DataFrame, capacity: int = 2048, tokenizer: str = "word_bpe_49k.json",
               tokenizers: str | None = None) -> DataFrame:
    """Tokenise and pack the rows of a table with ``doc_id`` and ``text``."""
    pieces = document_pieces(documents, tokenizer_file(tokenizer, tokenizers), capacity)
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")

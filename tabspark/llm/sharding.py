"""Shards for training data: a consistent-hash ring with virtual nodes and bounded loads.

Keys hash to cells of a ring on which every shard has many virtual nodes.  A key
belongs to the first node clockwise from its cell.  A full shard takes no more
keys; those that overflow continue clockwise.  So the balance is guaranteed, and
when a shard is added most keys stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged, with_rank

CELLS = 4096
VIRTUAL_NODES = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise.  A shard's nodes do not depend on the other shards."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % cells, shard)
        for shard in range(shards) for node in range(virtual_nodes))


def fill_ring(counts: Mapping[int, int], shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES,
              cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each cell go: (cell, first rank, end rank, shard, slot of the first).

    With ``slack`` 0 shard sizes differ by one at most; otherwise no shard holds
    more than ``1 + slack`` times the mean (rounded up).
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    if slack:
        room = [max(-(-total // shards), int((1 + slack) * total / shards))] * shards
    nodes = ring_nodes(shards, virtual_nodes, cells)
    filled, plan, first = [0] * shards, [], 0
    for cell in sorted(counts):
        while first < len(nodes) and nodes[first][0] < cell:
            first += 1
        rank, at = 0, first
        while rank < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            take = min(counts[cell] - rank, room[shard] - filled[shard])
            if take > 0:
                plan.append((cell, rank, rank + take, shard, filled[shard]))
                filled[shard] += take
                rank += take
            at += 1
    return plan


def assign_shards(df: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Only the number of keys in each of the 4,096 cells reaches the driver.  A null
    key hashes like any other value, and repeated rows each get a slot of their
    own.  A cell that holds most rows is numbered block by block.  The columns
    ``cell`` and ``rank`` are replaced if ``df`` has them.
    """
    spark = df.sparkSession
    staged = Staged(spark, "shards")
    ring = df.drop("cell", "rank", "shard", "slot").withColumn("cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    ranked = with_rank(staged, ring, "cell", "keys")
    keys = spark.read.parquet(staged.paths["keys"])
    counts = {row["cell"]: row["count"] for row in keys.groupBy("cell").count().collect()}
    plan = spark.createDataFrame(fill_ring(counts, shards, slack),
                                 "cell int, _first long, _end long, shard int, _slot long")
    here = (F.col("rank") >= F.col("_first")) & (F.col("rank") < F.col("_end"))
    return (ranked.join(F.broadcast(plan), "cell").where(here)
            .withColumn("slot", F.col("_slot") + F.col("rank") - F.col("_first"))
            .drop("cell", "rank", "_first", "_end", "_slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot; shard sizes in rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  All but the last
return rows with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import contamination, near_duplicates, packing, quality, toxicity
from tabspark.llm.staging import Staged


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with an ``_id`` for every row: its doc_id, or where that is null a negative number made from its text."""
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), -1 - F.abs(F.xxhash64("text") % F.lit(2**62))))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_id`` is not among the doc_ids of ``rejected``, which is stored first and so computed once."""
    ids = Staged(docs.sparkSession, "rejected").write(rejected.select(F.col("doc_id").alias("_id")).distinct(), "ids")
    return docs.join(near_duplicates.few(ids), "_id", "left_anti").drop("_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    docs = named(docs)
    return without(docs, toxicity.score(docs.select(F.col("_id").alias("doc_id"), "text"), model).where("score >= 0.5"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that are repeated in full, one."""
    docs = named(docs)
    groups = near_duplicates.near_duplicates(docs.select(F.col("_id").alias("doc_id"), "text"))
    repeated = Staged(spark, "repeated").write(docs.groupBy("_id").count().where("count > 1").select("_id"), "ids")
    if not repeated.isEmpty():
        ids = near_duplicates.few(repeated)
        docs = docs.join(ids, "_id", "left_anti").unionByName(docs.join(ids, "_id", "left_semi").distinct())
    return without(docs, groups.where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark question, whatever its numbers, names and units."""
    docs = named(docs)
    questions = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, contamination.contaminated(docs.select(F.col("_id").alias("doc_id"), "text"), questions))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2,048."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    staged = Staged(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

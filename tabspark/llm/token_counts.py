"""Token counts through a cache of digests: a text is encoded once, however often it comes back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged
from tabspark.llm.tokenizing import encoder, tokenizer_file
from tabspark.operators.joins import skew_join

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def content_digest(text: Column) -> Column:
    """SHA-256 of the text with white space trimmed and runs of it made one blank.  Neither changes the tokens."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), 256))


def count_tokens(df: DataFrame, text: str, definition: str, cache: str) -> DataFrame:
    """Add ``n_tokens``: tokens of the whole column ``text`` (0 for null), without special tokens added.

    ``definition`` is the content of a tokenizer file and ``cache`` a Parquet folder
    that only this function writes.  Content and tokenizer digests are looked up
    there.  Only distinct misses are encoded, and their counts are appended.
    Repeated rows come back as often as they came.  An empty table gives an
    empty result.  A column ``n_tokens`` of ``df`` is replaced.
    """
    spark = df.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    whole = F.coalesce(text, F.lit(""))
    staged = Staged(spark, "token-counts")
    rest = [c for c in df.columns if c not in (text, "n_tokens")]
    values = [c for c, kind in df.dtypes if not kind.startswith("map")]
    # 96 bits: among many billions of rows, 64 would give some two texts the same number.
    row = F.xxhash64(*values).cast("decimal(20,0)") * F.lit(2**32) + F.hash(*values)
    keys = staged.write(df.select(*rest, row.alias("_row"), content_digest(whole).alias("_content")), "keys")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return known.groupBy(F.col("content").alias("_content")).agg(F.max("n_tokens").alias("n_tokens"))

    misses = keys.groupBy("_content").agg(F.min("_row").alias("_row")).join(stored(), "_content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["_content"], pa.array([version] * len(batch), pa.string()),
                 pa.array(encoder(definition).count(batch["text"]), pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    # Of the copies of a text only the row with the least hash is encoded, once if it is repeated.
    texts = df.select(whole.alias("text"), row.alias("_row"))
    (texts.join(misses, "_row").dropDuplicates(["_row"]).select("_content", "text").mapInArrow(encode, CACHE_SCHEMA)
     .write.mode("append").parquet(cache))
    return skew_join(keys, stored(), "_content").drop("_row", "_content")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json",
                          tokenizers: str | None = None, cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the ``limit`` of tokens.

    Without a ``cache`` folder the run starts with an empty one of its own.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    cache = cache or f"{Staged(spark, 'token-cache').root}/counts"
    counted = count_tokens(documents, "text", tokenizer_file(tokenizer, tokenizers), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Streaming ingestion of arriving pages and survey submissions.

Both jobs read their input table as a Structured Streaming file source and
apply the same row-wise transformations as the batch jobs, so the stored
result of a stream over the whole table equals the batch stage.

Restarts are safe by construction:

* progress (which files were read, which micro-batches committed) lives in
  a checkpoint folder under the shared work folder;
* each micro-batch is written by ``foreachBatch`` into its own folder,
  ``batch_id=N``, replacing whatever a failed earlier attempt of the same
  batch left there; a replayed batch therefore overwrites, never appends
  twice, and a committed batch is never replayed.

``trigger(availableNow=True)`` processes what has arrived and stops, the
usual way to run a stream as a scheduled job; ``max_files`` bounds each
micro-batch when many files arrive at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabspark.plans.pay import PAY_COLUMNS, extract_rows, type_pay_rows
from tabspark.plans.survey import RAW_COLUMNS, harmonise
from tabspark.session import stage_path
from tabspark.sources import storage
from tabspark.sources.tables import table_path

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int = 16) -> DataFrame:
    """The stored table ``name`` as a stream of arriving files.

    The schema is taken from the stored file's footer; the source watches
    the folder and picks only files of this table.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    folder, base = os.path.split(path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", base).parquet(folder)


def _write_batch(frames: dict[str, DataFrame], sinks: dict[str, str], batch_id: int) -> None:
    for key, frame in frames.items():
        frame.write.mode("overwrite").option("compression", "zstd") \
            .parquet(os.path.join(sinks[key], f"{BATCH_COLUMN}={batch_id}"))


def run_stream(stream: DataFrame, transform, sinks: dict[str, str], checkpoint: str) -> None:
    """Run ``stream`` to the end of its available input.

    ``transform`` maps one micro-batch to a dict of frames keyed like
    ``sinks``; each is stored under its sink, one folder per batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(transform(batch), sinks, batch_id)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed batches of a sink, without the batch column."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)


def survey_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving survey submissions appended to a stored raw stage.

    Every submission is kept, late or not: the year comes from the sheet's
    survey year, not from the submission time.  Repeated rows are kept.
    """
    root = stage_path(spark, source_dir, "survey_stream")
    sinks = {"raw": os.path.join(root, "raw")}
    run_stream(stream_table(spark, source_dir, "survey_responses"),
               lambda batch: {"raw": harmonise(batch)}, sinks, os.path.join(root, "_checkpoint"))
    schema = harmonise(spark.read.parquet(table_path(source_dir, "survey_responses")).limit(0)).schema
    return read_sink(spark, sinks["raw"], schema).select(*RAW_COLUMNS)


def pay_pages_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving pay pages turned into typed pay rows, with a quarantine.

    Returns the stored pay rows; rejected pages are stored beside them
    (see ``pay_stream_rejects``).
    """
    root = stage_path(spark, source_dir, "pay_stream")
    sinks = {"rows": os.path.join(root, "rows"), "rejects": os.path.join(root, "rejects")}

    def transform(batch: DataFrame) -> dict[str, DataFrame]:
        rows, bad = extract_rows(batch.select("page_id", "label", "url", "html"))
        return {"rows": type_pay_rows(rows).select(*PAY_COLUMNS), "rejects": bad}

    run_stream(stream_table(spark, source_dir, "pay_pages"), transform, sinks, os.path.join(root, "_checkpoint"))
    empty = transform(spark.read.parquet(table_path(source_dir, "pay_pages")).limit(0))
    return read_sink(spark, sinks["rows"], empty["rows"].schema)


def pay_stream_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine that ``pay_pages_stream`` stored: rejected pages and why."""
    pay_pages_stream(spark, source_dir)
    root = stage_path(spark, source_dir, "pay_stream")
    pages = spark.read.parquet(table_path(source_dir, "pay_pages")).limit(0)
    schema = extract_rows(pages.select("page_id", "label", "url", "html"))[1].schema
    return read_sink(spark, os.path.join(root, "rejects"), schema)

"""Sinks for stored stages: Parquet and CSV, with typed read-back.

Most jobs store each copy of a stage in a folder of its own (``new_version``), so
a result that still reads an earlier copy stays valid while another job runs.
``newest_version`` finds the current copy; older ones are left for the owner of
the working folder to delete.  A stage that is refreshed in place, such as the
raw survey rows, is replaced as a whole or one partition at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.sources import storage

# Options shared by CSV writers and readers, so a written stage reads back
# unchanged: quotes are doubled inside quoted fields, a null is an empty
# unquoted field, an empty string is a quoted empty field, and leading or
# trailing white space is kept (Spark trims it on write by default).
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# What a quoted empty field is read as, before it becomes an empty string: the
# reader would otherwise keep the two quotes or make it a null.
_EMPTY = "\u0001"


def new_version(stage: str) -> str:
    """A new folder for one more copy of ``stage``."""
    return f"{stage}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, stage: str) -> str | None:
    """The latest copy of ``stage`` that was written to its end, or None."""
    done = [name for name in storage.folders(spark, stage) if storage.exists(spark, f"{stage}/{name}/_SUCCESS")]
    return f"{stage}/{max(done)}" if done else None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet stage at ``path`` with ``df`` (zstd, dictionary pages)."""
    writer = (df.write.mode("overwrite").option("compression", "zstd")
              .option("parquet.enable.dictionary", "true")
              .option("parquet.dictionary.page.size", str(2 * 1024 * 1024)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet stage, optionally only some of its columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              replace_partitions: bool = False) -> None:
    """Write ``df`` as CSV with a header.

    By default the whole stage is replaced.  With ``replace_partitions`` only
    the partitions present in ``df`` are replaced (dynamic partition
    overwrite); the others stay as stored.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV stage with a fixed ``schema`` or with inferred types.

    Columns come back in the order of ``schema`` even when some of them are
    partition columns encoded in folder names.
    """
    reader = spark.read.options(**CSV_OPTIONS | {"emptyValue": _EMPTY})
    if schema is not None:
        df = reader.schema(schema).csv(path)
        df = df.select(*[f.name for f in schema.fields])
    else:
        df = reader.option("inferSchema", str(bool(infer)).lower()).csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(f"`{c}`") != _EMPTY, F.col(f"`{c}`")).when(F.col(f"`{c}`") == _EMPTY, "")
                           for c in text})

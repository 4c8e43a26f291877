"""Readers for the stored input tables and the raw text dumps.

Every input table is one Parquet file (or folder) named after the table.
Reading goes through ``spark.read.parquet`` followed by a ``select``, so the
optimizer prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that the title dumps use for a missing value.
DUMP_NULL = "\\N"


def table_path(source_dir: str, name: str) -> str:
    """Path of the table ``name`` inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read the stored table ``name``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def dump_text(col: str | Column) -> Column:
    """A dump text cell with the dump's missing markers (``\\N`` and '') as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(DUMP_NULL, ""), F.lit(None).cast("string")).otherwise(c)


def read_dump(spark: SparkSession, source_dir: str, name: str,
              columns: list[str] | None = None) -> DataFrame:
    """Read a raw text dump, turning its missing markers into SQL nulls.

    Only string columns carry the markers; other columns pass unchanged.
    """
    df = read_table(spark, source_dir, name, columns)
    return df.select(*[
        dump_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])

"""Small questions to the store that a path names, local or shared.

They go through Spark's own file-system layer, so they answer alike for plain
paths and for addresses such as ``hdfs://`` or ``file://``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    system, target = _locate(spark, path)
    return system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several files."""
    system, target = _locate(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    system, target = _locate(spark, path)
    if not system.exists(target):
        return []
    return [found.getPath().getName() for found in system.listStatus(target) if found.isDirectory()]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store one line of text at ``path``, replacing an earlier one."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The line stored at ``path``, or None if there is none."""
    if not exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row[0] if row else None

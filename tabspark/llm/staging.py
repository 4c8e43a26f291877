"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a private one for local sessions without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="llm-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class Staged:
    """Tables written during one job.  ``drop`` removes one that nothing reads any more."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` once and return a frame that reads it, so that lineage ends here."""
        path = f"{self.root}/{name}"
        df.write.parquet(path, partitionBy=partition_by)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def with_rank(staged: Staged, df: DataFrame, group: str, name: str) -> DataFrame:
    """Store ``df`` with ``rank``, a gapless number from 0 within each value of ``group``.

    Rows are numbered inside each written block, and blocks are chained by their
    counts.  So a group that holds most of the rows is never sorted in one task.
    """
    rows = staged.write(
        df.withColumn("_block", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), name)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
               .select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    local = F.row_number().over(Window.partitionBy(group, "_block").orderBy("_at")) - 1
    return (rows.withColumn("_local", local).join(offsets, [group, "_block"])
            .withColumn("rank", F.col("_local") + F.col("_before")).drop("_local", "_before", "_block", "_at"))

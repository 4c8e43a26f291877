"""Session helpers: a tuned local session and the shared working folder.

Jobs that store intermediate stages or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; a private folder is created only for local sessions that leave it
unset (tests, laptops).  On a cluster an unset setting is an error, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tabspark", extra: dict | None = None) -> SparkSession:
    """A session with the settings every tabspark job expects.

    Adaptive execution re-plans joins and coalesces small shuffle partitions,
    and its skew handling splits oversized join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TABSPARK_DRIVER_MEMORY", "16g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stages, checkpoints and saved models.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without the setting gets a fresh private folder, which is then recorded in
    the session so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabspark-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def stage_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the stage ``name`` built from the tables in ``source_dir`` is stored.

    Stages from different input folders never overwrite each other.
    """
    place = source_dir if "://" in source_dir or source_dir.startswith("file:") else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "stages", tag, name)

"""Nearest-neighbour imputation of a few numeric columns.

A missing cell takes the mean of that column over the ``k`` nearest rows
that have it, by the NaN-aware Euclidean distance over the coordinates
present in both rows; ties at the last place go to the smaller row id.

Rows are never compared pairwise.  Two rows with the same coordinate
pattern (values and nulls) are at the same distance from everyone, so:

* recipients are the distinct patterns holding a null, not rows;
* a donor pattern can supply at most ``k`` rows, and only its ``k``
  smallest ids can ever be chosen, so each pattern keeps those (a window
  over the pattern);
* the blocked exact search of ``knn_join`` matches recipient patterns with
  donor rows, and the filled values are joined back by pattern.

The work grows with the number of distinct patterns, which for binned
midpoint columns is bounded by their value domains, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.operators.neighbors import knn_join


def impute_knn(df: DataFrame, cols: Sequence[str], id_col: str, k: int = 5) -> DataFrame:
    """``df`` with nulls in ``cols`` filled from the ``k`` nearest donors.

    A row whose pattern reaches no donor (no shared present coordinate)
    gets the column's mean over its non-null values; a column without
    values stays null.  Present cells and other columns are unchanged.
    """
    cols = list(cols)
    vec = F.array(*[F.col(c).cast("double") for c in cols]).alias("_v")
    pid = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols])
    patterned = df.withColumn("_pid", pid)
    # Distinct patterns with their coordinates; the hash only names them.
    patterns = patterned.groupBy(*cols).agg(F.first("_pid").alias("_pid")).select("_pid", *cols, vec).persist()
    ranked = patterned.select(id_col, "_pid", *cols).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_pid").orderBy(id_col)))
    kept = ranked.where(F.col("_r") <= k)
    # Repeated rows share an id but are separate donors: each kept row gets
    # its own key, id * m + j, which still orders donors by id.
    kept = kept.withColumn("_j", F.row_number().over(Window.partitionBy(id_col).orderBy("_pid", "_r")) - 1)
    m = kept.agg(F.max("_j")).first()[0]
    m = int(m or 0) + 1
    donors_all = kept.select((F.col(id_col).cast("long") * F.lit(m) + F.col("_j")).alias("_did"),
                             *cols, vec).persist()
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()

    fills = []
    for c in cols:
        recipients = patterns.where(F.col(c).isNull()).select("_pid", "_v")
        donors = donors_all.where(F.col(c).isNotNull()).select("_did", "_v", F.col(c).cast("double").alias("_val"))
        near = knn_join(recipients, donors.select("_did", "_v"), "_pid", "_did", "_v", k, metric="nan_euclidean")
        filled = near.join(donors.select("_did", "_val"), "_did") \
            .groupBy("_pid").agg(F.avg("_val").alias(f"_fill_{c}"))
        fills.append(filled)

    out = patterned
    for c, filled in zip(cols, fills):
        out = out.join(filled, "_pid", "left")
    out = out.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}"), F.lit(means[c]).cast("double"))
        for c in cols})
    return out.select(*df.columns)

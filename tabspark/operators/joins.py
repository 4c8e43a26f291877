"""Joins: skew-aware equi-joins, lookups and member-frequency scoring.

A single key may hold a large share of a table (one person credited on a
tenth of all credits).  A plain sort-merge join sends every row of that key
to one task.  ``skew_join`` finds such hot keys with a cheap partial
aggregate and joins their rows through a broadcast of the matching rows of
the other side, which is bounded by the number of hot keys; all other keys
take the ordinary shuffle join.  Adaptive execution's skew handling stays on
as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.binning import threshold_score

# At most this many keys are treated as hot; their rows on the lookup side
# are broadcast, so the bound keeps the broadcast small.
MAX_HOT_KEYS = 1000

# Experience scores from the mean member frequency: (minimum, score) pairs.
EXPERIENCE_LIKERT = [(30, 5), (20, 4), (10, 3), (5, 2)]
# A member counts as experienced above this frequency.
EXPERIENCED_ABOVE = 10


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(df: DataFrame, key: str, min_share: float | None = None,
             max_keys: int = MAX_HOT_KEYS) -> list:
    """Keys of ``df`` holding at least ``min_share`` of its rows with a key, found in one pass.

    The default share is half a shuffle partition's fair share, so a key is
    hot when it alone would overload a task.  At most ``max_keys`` keys, the
    heaviest first, are returned; the list is small by construction.
    """
    spark = df.sparkSession
    if min_share is None:
        min_share = 1.0 / (2 * _shuffle_partitions(spark))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    seen = Observation()
    rows = (counts.observe(seen, F.sum("count").alias("total"))
            .orderBy(F.desc("count")).limit(max_keys).collect())
    if not rows:
        return []
    threshold = max(2, int(seen.get["total"] * min_share))
    return [r[key] for r in rows if r["count"] >= threshold]


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
              hot: list | None = None) -> DataFrame:
    """Equi-join on ``key`` that keeps hot keys of ``left`` off a single task.

    ``right`` is expected to hold few rows per key (a lookup or a per-key
    aggregate), so its rows for the hot keys form a small broadcast.  Rows of
    ``left`` with hot keys join against that broadcast in place, the rest take
    a shuffle join.  ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``; every left row goes through exactly one branch.
    """
    if hot is None:
        hot = hot_keys(left, key)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    not_hot = F.coalesce(~is_hot, F.lit(True))
    hot_part = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, how)
    cold_part = left.where(not_hot).join(right.where(not_hot), key, how)
    return hot_part.unionByName(cold_part)


def lookup_map(mapping: dict[str, str]) -> Column:
    """A literal map for a tiny, fixed lookup table (tens of entries)."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup_join(df: DataFrame, col: str, mapping: dict[str, str], out: str) -> DataFrame:
    """Left join of ``col`` to a small fixed name-to-code table.

    Unknown or null names get null.  The table is a literal map, so the
    lookup happens inside the projection with no join at all.
    """
    return df.withColumn(out, F.try_element_at(lookup_map(mapping), F.col(col)))


def member_frequency(pieces: DataFrame, member: str = "member") -> DataFrame:
    """Number of occurrences of each member across all rows of ``pieces``."""
    return pieces.groupBy(member).agg(F.count(F.lit(1)).alias("frequency"))


def member_experience(base: DataFrame, key: str, pieces: DataFrame, member: str = "member",
                      frequencies: DataFrame | None = None) -> DataFrame:
    """Score each ``base`` row by how often its members occur overall.

    ``pieces`` holds one ``(key, member)`` row per list member, repeats kept.
    A member's frequency is its number of pieces, or that in the given
    ``frequencies`` table of ``(member, frequency)``, 0 if it isn't there.  Per key:
    ``experienced_actor_count`` counts members with frequency above 10 and
    ``experienced_actors_likert`` scores the mean frequency 5, 4, 3, 2 at 30,
    20, 10, 5 and 1 below.  Rows without members get 0 and 1.

    The frequency table is joined back on the member, which is where skew
    bites (one member on a tenth of all rows), so the join is skew-aware.
    Frequencies aggregate map-side, so the hot member never reaches a single
    task before the join either.
    """
    given = frequencies is not None
    frequencies = frequencies if given else member_frequency(pieces, member)
    scored = skew_join(pieces.select(key, member), frequencies, member, "left" if given else "inner") \
        .withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    per_key = scored.groupBy(key).agg(
        F.count_if(F.col("frequency") > EXPERIENCED_ABOVE).alias("experienced_actor_count"),
        F.avg("frequency").alias("_mean_frequency"))
    per_key = per_key.select(
        key, "experienced_actor_count",
        threshold_score("_mean_frequency", EXPERIENCE_LIKERT).alias("experienced_actors_likert"))
    out = base.join(per_key, key, "left")
    return out.withColumns({
        "experienced_actor_count": F.coalesce(F.col("experienced_actor_count"), F.lit(0)).cast("bigint"),
        "experienced_actors_likert": F.coalesce(F.col("experienced_actors_likert"), F.lit(1)).cast("int"),
    })

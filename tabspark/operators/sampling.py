"""Repeatable sampling, splitting and ranking without a single partition.

Spark's ``rand``, ``sample`` and ``randomSplit`` depend on partitioning, so a
rerun on a differently partitioned input picks different rows.  Here every
choice is driven by a seeded hash of a row key: the same rows come out on
every run and under any partitioning.

Exact sizes ("exactly round(0.05 n) rows", "ceil(0.2 n) test rows", "at most
5,000 per class") need a rank in hash order.  A global ``row_number`` would
pull the whole table through one task, so ``seeded_rank`` buckets rows by
the top bits of the hash, counts each bucket, turns the counts into running
offsets (a table of at most groups x 2^bits rows) and numbers rows within
each bucket only.  The per-bucket windows run in parallel.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
_MASK63 = 0x7FFFFFFFFFFFFFFF


def seeded_hash(seed: int | str, *cols: str | Column) -> Column:
    """Non-negative 63-bit hash of ``cols`` salted with ``seed``.

    Different salts give independent orders, so a split taken after a sample
    is not lopsided.
    """
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols]) \
        .bitwiseAND(F.lit(_MASK63))


def seeded_rank(df: DataFrame, h: Column, tiebreak: list[str], group_cols: list[str] | None = None,
                bits: int = 12, out: str = "_rank", with_total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ``(h, tiebreak)`` order.

    Ranks restart per ``group_cols``.  ``with_total`` also adds each group's
    row count.  Rows with equal ``h`` and tiebreak values (exact copies)
    take consecutive ranks in any order, which is immaterial for copies.
    """
    group_cols = list(group_cols or [])
    work = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 63 - bits))
    counts = work.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            *([F.sum("_n").over(Window.partitionBy(*group_cols)).alias(with_total)]
                              if with_total else []))
    # The offsets table holds at most (groups x 2^bits) rows.
    ranked = work.join(F.broadcast(offsets), [*group_cols, "_b"])
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *tiebreak)
    ranked = ranked.withColumn(out, F.col("_off") + F.row_number().over(within))
    return ranked.select(*df.columns, out, *([with_total] if with_total else []))


def round_half_even(x: Fraction) -> int:
    """Round an exact fraction to the nearest integer, halves to even."""
    return round(x)


def fraction_size(frac: float, n: int, how: str) -> int:
    """``round`` (halves to even) or ``ceil`` of ``frac * n``, computed exactly."""
    exact = Fraction(str(frac)) * n
    return round_half_even(exact) if how == "round" else math.ceil(exact)


def sample_n(df: DataFrame, n: int, key_cols: list[str], seed: int | str = SEED) -> DataFrame:
    """Exactly ``n`` rows (all when fewer) without replacement, repeatably.

    A distributed top-n by seeded hash: each partition keeps its n best rows
    and only those are merged.
    """
    h = seeded_hash(f"sample-{seed}", *key_cols)
    return df.withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")


def sample_fraction(df: DataFrame, frac: float, key_cols: list[str], seed: int | str = SEED) -> DataFrame:
    """Exactly ``round(frac * n)`` rows without replacement, repeatably."""
    n = df.count()
    k = fraction_size(frac, n, "round")
    ranked = seeded_rank(df, seeded_hash(f"fraction-{seed}", *key_cols), key_cols)
    return ranked.where(F.col("_rank") <= k).drop("_rank")


def train_test_split(df: DataFrame, test_frac: float, key_cols: list[str], seed: int | str = SEED,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly ``ceil(test_frac * n)`` rows, else 'train'.

    Not stratified; the test rows are those first in seeded-hash order.
    """
    n = df.count()
    k = fraction_size(test_frac, n, "ceil")
    ranked = seeded_rank(df, seeded_hash(f"split-{seed}", *key_cols), key_cols)
    return ranked.withColumn(out, F.when(F.col("_rank") <= k, "test").otherwise("train")).drop("_rank")


def split_wide_rows(df: DataFrame, test_frac: float, key_cols: list[str], seed: int | str = SEED,
                    out: str = "split", bits: int = 12) -> DataFrame:
    """The split of ``train_test_split`` for rows that are too wide to be shuffled.

    Counts of hash ranges, and of the hashes in one of them, tell where the test
    rows end, so that rows are marked where they are stored.  Only rows that share
    the last hash, as copies of a key do, are ranked.
    """
    h = seeded_hash(f"split-{seed}", *key_cols)
    part = F.shiftrightunsigned(h, 63 - bits)
    ranges = df.groupBy(part.alias("part")).count().orderBy("part").collect()
    k = fraction_size(test_frac, sum(row["count"] for row in ranges), "ceil")
    if k == 0:
        return df.withColumn(out, F.lit("train"))
    for row in ranges:
        if k <= row["count"]:
            break
        k -= row["count"]
    hashes = df.where(part == row["part"]).groupBy(h.alias("h")).count()
    last = hashes.withColumn("upto", F.sum("count").over(Window.orderBy("h"))).where(F.col("upto") >= k).orderBy("h").first()
    marked = df.withColumn(out, F.when(h <= last["h"], "test").otherwise("train"))
    if last["upto"] == k:
        return marked
    room = k - last["upto"] + last["count"]
    rank = F.row_number().over(Window.partitionBy(h).orderBy(*key_cols))
    shared = df.where(h == last["h"]).withColumn(out, F.when(rank <= room, "test").otherwise("train"))
    return marked.where(h != last["h"]).unionByName(shared)


def kfold_assign(df: DataFrame, k: int, key_cols: list[str], seed: int | str = SEED,
                 out: str = "fold") -> DataFrame:
    """Add ``out`` in ``0..k-1``; fold sizes differ by at most one."""
    ranked = seeded_rank(df, seeded_hash(f"fold-{seed}", *key_cols), key_cols)
    return ranked.withColumn(out, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def stratified_cap(df: DataFrame, group_col: str, cap: int, key_cols: list[str],
                   seed: int | str = SEED, bits: int = 12) -> DataFrame:
    """At most ``cap`` rows per value of ``group_col``; smaller groups stay whole.

    Rows are taken in seeded-hash order.  Counts of hash ranges tell which
    ranges of a group are taken whole and which one is cut, so only the rows of
    that one are sorted.
    """
    work = df.withColumn("_h", seeded_hash(f"cap-{seed}", *key_cols)) \
        .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 63 - bits)).withColumn("_g", F.col(group_col))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most (groups x 2^bits) rows; those wholly beyond the cap are left out.
    ranges = work.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n")) \
        .select(F.struct("_g", "_b").alias("_range"), "_n", (cap - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_room")) \
        .where("_room > 0")
    taken = work.join(F.broadcast(ranges), F.struct("_g", "_b").eqNullSafe(F.col("_range")))
    cut = taken.where("_n > _room").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_g", "_b").orderBy("_h", *key_cols))).where("_rank <= _room")
    return taken.where("_n <= _room").select(*df.columns).union(cut.select(*df.columns))

"""Aggregations and profiles: counts, completeness, exact quantiles, box
statistics, histograms, kernel density, correlations and column glimpses.

Exact quantiles are computed without holding a group's values in one task.
Values are first reduced to distinct ``(value, count)`` pairs (map-side),
then placed in monotone value buckets.  Bucket counts (a small table) give
each bucket's rank offset; only the few buckets that hold a wanted rank are
then ranked in detail.  A value repeated across a third of the rows is a
single distinct pair and costs nothing extra.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.session import work_root

# Monotone bucketing of doubles for rank offsets: 64 buckets per unit of
# log1p(|x|), so each bucket spans about 1.6% of the value range it covers.
_BUCKETS_PER_LOG_UNIT = 64


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    Grouped statistics keep null as a group of its own, so joining them back
    must treat null keys as equal.  Spark plans ``<=>`` keys as a hash join.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_rk_{k}" for k in keys])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count()


def completeness_by_group(df: DataFrame, group_cols: list[str], cols: list[str],
                          name_col: str = "column", out: str = "pct_present") -> DataFrame:
    """Percentage of non-null values of each column per group, one decimal.

    One ``agg`` computes all columns; the wide result is unpivoted to one
    row per group and column.  Halves round to even.
    """
    wide = df.groupBy(*group_cols).agg(
        *[F.bround(F.count(F.col(c)) * 100.0 / F.count(F.lit(1)), 1).alias(c) for c in cols])
    return wide.unpivot(group_cols, cols, name_col, out)


def _value_bucket(v: Column) -> Column:
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * _BUCKETS_PER_LOG_UNIT).cast("long")


def distinct_values(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Distinct non-null values per group with their counts, stored once.

    Columns ``(group..., value, _cnt, _b)``.  All ranks are derived from this
    reduced table, so the input is scanned a single time.
    """
    work_root(df.sparkSession)
    return (df.where(F.col(value).isNotNull())
            .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_cnt"))
            .withColumn("_b", _value_bucket(F.col(value))).checkpoint())


def bucket_offsets(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group and value bucket: ``_n`` rows, ``_off`` rows in earlier buckets, and the group's ``n``."""
    buckets = values.groupBy(*group_cols, "_b").agg(F.sum("_cnt").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select(
        *group_cols, "_b", "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("n"))


def values_at_ranks(values: DataFrame, buckets: DataFrame, group_cols: list[str], value: str,
                    targets: DataFrame) -> DataFrame:
    """Value at each 0-based rank in ``targets`` (columns ``group..., _r``).

    Adds ``_v`` to ``targets``.  Only buckets holding a target rank are ranked
    in detail.
    """
    tb = join_null_safe(targets, buckets, group_cols).where(
        (F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_n"))
    ).select(*group_cols, "_r", "_b", "_off")
    wanted = tb.select(*group_cols, "_b").distinct()
    in_wanted = join_null_safe(values, wanted, [*group_cols, "_b"], "left_semi")
    before = Window.partitionBy(*group_cols, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = in_wanted.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    hit = join_null_safe(ranked, tb, [*group_cols, "_b"]).where(
        (F.col("_r") >= F.col("_off") + F.col("_before"))
        & (F.col("_r") < F.col("_off") + F.col("_before") + F.col("_cnt")))
    return hit.select(*group_cols, "_r", F.col(value).cast("double").alias("_v"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str,
                    qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles with linear interpolation, ignoring nulls, per group.

    The q-quantile sits at position ``q (n - 1)`` of the ascending values
    counted from 0.  Output: ``group..., n, <name>...``; only groups with at
    least one value appear.
    """
    if not group_cols:
        # One constant group keeps every internal join keyed.
        out = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], value, qs, names)
        return out.drop("_g")
    return _quantiles(distinct_values(df, group_cols, value), group_cols, value, qs, names)


def _quantiles(values: DataFrame, group_cols: list[str], value: str,
               qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    buckets = bucket_offsets(values, group_cols)
    totals = buckets.select(*group_cols, "n").distinct()
    pos = totals.select(*group_cols, "n", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_qi", "_q"))
    pos = pos.withColumn("_pos", F.col("_q") * (F.col("n") - 1)) \
        .withColumn("_lo", F.floor("_pos").cast("long")).withColumn("_hi", F.ceil("_pos").cast("long"))
    targets = pos.select(*group_cols, F.col("_lo").alias("_r")).union(
        pos.select(*group_cols, F.col("_hi").alias("_r"))).distinct()
    at = values_at_ranks(values, buckets, group_cols, value, targets)
    lo = at.withColumnRenamed("_r", "_lo").withColumnRenamed("_v", "_vlo")
    hi = at.withColumnRenamed("_r", "_hi").withColumnRenamed("_v", "_vhi")
    res = join_null_safe(join_null_safe(pos, lo, [*group_cols, "_lo"]), hi, [*group_cols, "_hi"])
    res = res.withColumn("_qv", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo")))
    wide = res.groupBy(*group_cols, "n").pivot("_qi", list(range(len(qs)))).agg(F.first("_qv"))
    return wide.select(*group_cols, F.col("n").cast("bigint").alias("n"),
                       *[F.col(str(i)).alias(name) for i, name in enumerate(names)])


def approx_quantiles(df: DataFrame, group_cols: list[str], value: str,
                     qs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    Each result is one of the group's values; its rank is within about
    ``n / accuracy`` of the exact one.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy).alias("_qs"))
    return agg.select(*group_cols, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])


def iqr_bounds(df: DataFrame, group_cols: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Per group: n, q1, median, q3 and the fences ``q1 - k iqr`` and ``q3 + k iqr``."""
    return _fenced(exact_quantiles(df, group_cols, value, *_QUARTILES), k)


_QUARTILES = ([0.25, 0.5, 0.75], ["q1", "median", "q3"])


def _fenced(quartiles: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns({"iqr": iqr, "lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})


def iqr_filter(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within the IQR fences of the whole column, inclusive.

    Null values drop out.  The fences are two scalars, computed by a
    distributed exact quantile and applied as a filter.
    """
    b = iqr_bounds(df, [], value, k).select("lower", "upper").collect()
    if not b:
        return df.where(F.lit(False))
    lower, upper = b[0]["lower"], b[0]["upper"]
    return df.where(F.col(value).between(F.lit(lower), F.lit(upper)))


def box_stats(df: DataFrame, group_cols: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within the fences; outliers are
    values outside them.  Everything is read off the distinct values.
    """
    if not group_cols:
        return box_stats(df.withColumn("_g", F.lit(0)), ["_g"], value, k).drop("_g")
    values = distinct_values(df, group_cols, value)
    b = _fenced(_quantiles(values, group_cols, value, *_QUARTILES), k)
    v, lower, upper = F.col(value), F.col("lower"), F.col("upper")
    extra = join_null_safe(values, b.select(*group_cols, "lower", "upper"), group_cols).groupBy(*group_cols).agg(
        F.min(F.when(v >= lower, v)).cast("double").alias("lower_whisker"),
        F.max(F.when(v <= upper, v)).cast("double").alias("upper_whisker"),
        F.sum(F.when((v < lower) | (v > upper), F.col("_cnt")).otherwise(0)).cast("bigint").alias("outliers"))
    return join_null_safe(b, extra, group_cols)


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin i (1..bins) covers ``[lo, hi)`` and the last bin also holds the
    maximum.  When all values are equal the range is that value +- 0.5.
    Empty bins appear with 0.  The range is two scalars; the bin counts are
    a small aggregate.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    mm = df.where(v.isNotNull()).agg(F.min(v).alias("mn"), F.max(v).alias("mx")).collect()[0]
    mn, mx = mm["mn"], mm["mx"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"),
                           F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("rows"))
    if mn == mx:
        mn, mx = mn - 0.5, mx + 0.5
    width = (mx - mn) / bins
    idx = F.least(F.lit(bins), F.floor((v - F.lit(mn)) / F.lit(mx - mn) * bins).cast("int") + 1)
    counts = df.where(v.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(mn) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(mx)).otherwise(F.lit(mn) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")).orderBy("bin")


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the maximum.

    Bandwidth is Scott's rule, ``h = stddev_samp * n^(-1/5)``.  Values are
    reduced to distinct ``(value, count)`` pairs first; each pair then adds
    its weighted kernel to every grid point inside one aggregation, so the
    work is distinct values x grid points with map-side combining and no
    data shuffle beyond the grid-sized partial sums.  Fewer than two values
    or ``h = 0`` gives null densities.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    s = df.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("mn"),
                                    F.max(v).alias("mx"), F.stddev_samp(v).alias("sd")).collect()[0]
    n, mn, mx, sd = s["n"], s["mn"], s["mx"], s["sd"]
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if n == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    step = (mx - mn) / (points - 1) if points > 1 else 0.0
    xs = grid.select("point", (F.lit(mn) + F.col("point") * F.lit(step)).alias("x"))
    h = sd * n ** (-0.2) if (sd is not None and n >= 2) else 0.0
    if n < 2 or not h or math.isnan(h):
        return xs.withColumn("density", F.lit(None).cast("double"))
    distinct = df.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    contrib = distinct.select(
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda i: F.col("_w") * F.exp(-0.5 * F.pow((F.lit(mn) + i * F.lit(step) - F.col("_v")) / F.lit(h), 2))
        )).alias("point", "_k"))
    dens = contrib.groupBy("point").agg((F.sum("_k") * F.lit(norm)).alias("density"))
    return xs.join(dens, "point", "left").orderBy("point")


def correlation_pairs(df: DataFrame, cols: list[str], weak_below: float = 0.2) -> DataFrame:
    """Pearson r for every unordered column pair over rows where both are present.

    One aggregation computes all pairs with ``regr_*`` sums (which skip rows
    where either side is null).  r is null with fewer than two rows or when
    either side is constant there; ``weak`` flags ``|r| < weak_below``.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(b).cast("double"), F.col(a).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_sxy(y, x).alias(f"sxy{i}")]
    if not pairs:
        return df.sparkSession.createDataFrame([], "a string, b string, r double, weak boolean")
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
        r = F.when(ok, F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    long = wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    return long.withColumn("weak", F.abs(F.col("r")) < weak_below)


def glimpse(df: DataFrame, order_cols: list[str], n: int = 5, width: int = 50) -> DataFrame:
    """Profile: per column its position, name, type, row count and first values.

    The first ``n`` rows by ``order_cols`` come from a distributed top-n; their
    values are rendered as text (null as 'None', texts over ``width``
    characters cut and given '...') and joined with ', '.
    """
    spark = df.sparkSession
    cols = df.columns
    total = df.count()
    head = df.orderBy(*order_cols).limit(n)
    head = head.withColumn("_i", F.row_number().over(Window.orderBy(*order_cols)))

    def render(c: str) -> Column:
        t = F.col(f"`{c}`").cast("string")
        cut = F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
        return F.coalesce(cut, F.lit("None"))

    long = head.select("_i", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), render(c).alias("v")) for i, c in enumerate(cols)
    ])).alias("p")).select("_i", "p.position", "p.v")
    samples = long.groupBy("position").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_i", "v"))), lambda s: s["v"]), ", ")
        .alias("sample"))
    meta = spark.createDataFrame(
        [(i + 1, c, t) for i, (c, t) in enumerate(df.dtypes)], "position int, column string, type string")
    out = meta.join(samples, "position", "left").select(
        "position", "column", "type", F.lit(total).cast("bigint").alias("rows"),
        F.coalesce(F.col("sample"), F.lit("")).alias("sample"))
    return out.orderBy("position")

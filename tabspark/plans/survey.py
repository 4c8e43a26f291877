"""Developer-survey jobs: harmonise yearly sheets, recode, flag, profile.

Stages:

* raw (``survey_merge``): the yearly answers under one canonical 20-column
  schema with three numeric midpoints, stored as CSV partitioned by
  ``Year`` so that one year can be replaced without touching the others;
* wide (``survey_wide``): recoded answers, technology flags and grouped
  demographics, stored as CSV;
* cohort (``survey_cohort``): the encoded United States salary cohort.

The input table holds every year's sheet with that year's column names;
``conform_versions`` maps them to the canonical names in a single
projection, so the table is scanned once for all years.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark import presets as P
from tabspark.functions.arrays import split_pieces
from tabspark.functions.stats import normal_quantile
from tabspark.functions.text import (
    contains_any, digit_run_mean, flag_column_name, keyword_flag, recode_by_pattern, recode_exact,
)
from tabspark.operators.aggregates import (
    approx_quantiles, box_stats, bucket_offsets, completeness_by_group, correlation_pairs, distinct_values,
    exact_quantiles, glimpse, histogram, iqr_bounds, iqr_filter, join_null_safe, kernel_density,
)
from tabspark.operators.columns import conform_versions, fill_text, impute_mean
from tabspark.operators.encode import category_vocabularies, multi_hot_map, one_hot_map, token_vocabulary
from tabspark.operators.impute import impute_knn
from tabspark.operators.sampling import sample_n
from tabspark.session import stage_path
from tabspark.sources import storage
from tabspark.sources.stages import new_version, read_csv, write_csv
from tabspark.sources.tables import read_table

MIDPOINTS = [("YearsCodeProAvg", "YearsCodePro"), ("OrgSizeAvg", "OrgSize"), ("AgeAvg", "Age")]

RAW_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("Year", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in P.SURVEY_TEXT_COLUMNS]
    + [T.StructField("AnnualSalary", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c, _ in MIDPOINTS])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

FLAG_COLUMNS = [flag_column_name(kw) for _, kws in P.TECH_KEYWORDS for kw in kws]
WIDE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField(c, T.StringType()) for c in FLAG_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in ("sexuality_grouped", "ethnicity_grouped", "aws")])
WIDE_COLUMNS = [f.name for f in WIDE_SCHEMA.fields]

# Ranks of one value that a task expands at a time.
QQ_CHUNK = 10_000
SALARY_QUARTILES = ([0.25, 0.5, 0.75], ["q25", "q50", "q75"])


# ---------------------------------------------------------------- raw stage

def harmonise(responses: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Map each year's sheet to the canonical raw schema and add midpoints.

    Rows of years outside ``years`` (default 2017-2023) are not read.  Values
    are unchanged; a column a year lacks is null.  The midpoints are the mean
    of every digit run of the experience, company-size and age answers.
    """
    years = years or P.SURVEY_YEARS
    renames = {y: P.SURVEY_RENAMES[y] for y in years}
    columns = [(c, "string") for c in P.SURVEY_TEXT_COLUMNS] + [("AnnualSalary", "double")]
    base = responses.withColumn("Year", F.col("survey_year").cast("bigint"))
    conformed = conform_versions(base, "survey_year", renames, columns, keep=["response_id", "Year"])
    return conformed.withColumns({out: digit_run_mean(src) for out, src in MIDPOINTS}).select(*RAW_COLUMNS)


def build_survey_merge(spark: SparkSession, source_dir: str, years: list[int] | None = None) -> DataFrame:
    """The harmonised raw rows as a lazy plan over the responses table."""
    return harmonise(read_table(spark, source_dir, "survey_responses"), years)


def raw_stage_path(spark: SparkSession, source_dir: str) -> str:
    return stage_path(spark, source_dir, "survey_raw")


def survey_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the raw stage, replace the stored CSV and read it back typed."""
    path = raw_stage_path(spark, source_dir)
    write_csv(build_survey_merge(spark, source_dir), path, partition_by=["Year"])
    return read_csv(spark, path, RAW_SCHEMA)


def survey_years_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey year 2017-2023: rows, rows with a salary, loaded or skipped."""
    raw = build_survey_merge(spark, source_dir)
    counts = raw.groupBy("Year").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count("AnnualSalary").alias("salary_rows"))
    years = spark.createDataFrame([(y,) for y in P.SURVEY_YEARS], "Year bigint")
    out = years.join(counts, "Year", "left").select(
        "Year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("salary_rows", F.lit(0)).cast("bigint").alias("salary_rows"))
    return out.withColumn("status", F.when(F.col("rows") > 0, "loaded").otherwise("skipped")).orderBy("Year")


def survey_year_refresh(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Replace one year's rows in the stored raw stage; other years stay as stored.

    The stage is partitioned by ``Year``, and only the ``Year=<year>`` folder is
    overwritten.  So a rerun gives the same stage, and a year that the source no
    longer has is emptied.  A missing stage is first built in full.
    """
    path = raw_stage_path(spark, source_dir)
    if not storage.exists(spark, path):
        write_csv(build_survey_merge(spark, source_dir), path, partition_by=["Year"])
    fresh = build_survey_merge(spark, source_dir, [year])
    write_csv(fresh.drop("Year"), f"{path}/Year={year}")
    return read_csv(spark, path, RAW_SCHEMA)


# ---------------------------------------------------------------- recodes, flags, groups

def tech_flags(df: DataFrame) -> dict[str, Column]:
    """The 27 keyword flags, then ``aws``, as yes/no expressions."""
    flags = {}
    for col, keywords in P.TECH_KEYWORDS:
        for kw in keywords:
            flags[flag_column_name(kw)] = keyword_flag(col, [kw])
    flags["aws"] = keyword_flag("PlatformWorkedWith", P.AWS_SYNONYMS)
    return flags


def recodes() -> dict[str, Column]:
    """Short labels for education, employment, country and gender."""
    return {
        "EdLevel": recode_by_pattern("EdLevel", P.EDUCATION_RULES),
        "Employment": recode_by_pattern("Employment", P.EMPLOYMENT_RULES),
        "Country": recode_by_pattern("Country", P.COUNTRY_RULES),
        "Gender": recode_exact("Gender", P.GENDER_EXACT),
    }


def gender_group(col: str = "Gender") -> Column:
    expr = None
    for needles, label in P.GENDER_GROUPS:
        cond = F.coalesce(contains_any(col, needles), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(P.GENDER_DEFAULT)


def sexuality_group(col: str = "Sexuality") -> Column:
    expr = None
    for needles, label in P.SEXUALITY_GROUPS:
        cond = contains_any(col, needles)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def ethnicity_group(col: str = "Ethnicity") -> Column:
    c = F.col(col)
    return (F.when(contains_any(col, P.ETHNICITY_MAJORITY), "non-minority")
            .when(c.isNull() | c.isin(P.ETHNICITY_NO_ANSWER), F.lit(None).cast("string"))
            .otherwise("minority"))


def survey_tech_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yes/no columns per language, database and platform keyword."""
    raw = build_survey_merge(spark, source_dir)
    flags = tech_flags(raw)
    return raw.select("response_id", *[v.alias(k) for k, v in flags.items()])


def survey_recodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Education, employment, country and gender recoded by ordered rules."""
    raw = build_survey_merge(spark, source_dir)
    return raw.select("response_id", *[v.alias(k) for k, v in recodes().items()])


def survey_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coarse gender, sexuality and ethnicity groups."""
    raw = build_survey_merge(spark, source_dir)
    return raw.select("response_id", gender_group().alias("gender_grouped"),
                      sexuality_group().alias("sexuality_grouped"),
                      ethnicity_group().alias("ethnicity_grouped"))


def widen(raw: DataFrame) -> DataFrame:
    """Raw rows plus recodes, the 27 flags, the two groups and ``aws``."""
    flags = tech_flags(raw)
    rec = recodes()
    out = raw.select(
        *[rec[c].alias(c) if c in rec else F.col(c) for c in RAW_COLUMNS],
        *[flags[c].alias(c) for c in FLAG_COLUMNS],
        sexuality_group().alias("sexuality_grouped"),
        ethnicity_group().alias("ethnicity_grouped"),
        flags["aws"].alias("aws"))
    return out


def survey_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the wide stage, store it as CSV and read it back typed."""
    path = new_version(stage_path(spark, source_dir, "survey_wide"))
    write_csv(widen(build_survey_merge(spark, source_dir)), path)
    return read_csv(spark, path, WIDE_SCHEMA)


# ---------------------------------------------------------------- cohort

def cohort_candidates(wide: DataFrame) -> DataFrame:
    """Wide rows of the cohort's country and years, whatever their pay."""
    return wide.where((F.col("Country") == P.COHORT_COUNTRY) & ~F.col("Year").isin(P.COHORT_EXCLUDED_YEARS))


def cohort_from_wide(wide: DataFrame, keep_outliers: bool = False) -> DataFrame:
    """The encoded United States salary cohort from wide rows.

    Keeps United States rows outside the excluded years with salary above 1,
    adds the gender group and multi-hot developer roles (vocabulary from the
    country and year filtered rows), drops the listed columns, removes
    salary outliers by the IQR rule (unless they are kept) and one-hot encodes
    the remaining text columns (smallest level left out).
    """
    base = cohort_candidates(wide)
    roles = token_vocabulary(base, "DevType", ";")
    rows = base.where(F.col("AnnualSalary") > 1).select(
        *base.columns, gender_group().alias("gender_grouped"),
        multi_hot_map("DevType", roles, ";").alias("devtype_flags"))
    rows = rows.drop(*P.COHORT_DROPPED)
    kept = rows if keep_outliers else iqr_filter(rows, "AnnualSalary")
    text = [f.name for f in kept.schema.fields if isinstance(f.dataType, T.StringType)]
    vocab = category_vocabularies(kept, text)
    return kept.select("response_id", "Year", "AnnualSalary", *[m for m, _ in MIDPOINTS],
                       "devtype_flags", one_hot_map(vocab).alias("category_flags"))


def survey_cohort(spark: SparkSession, source_dir: str, keep_outliers: bool = False) -> DataFrame:
    """The encoded salary cohort, read straight from the responses."""
    return cohort_from_wide(widen(build_survey_merge(spark, source_dir)).select(*WIDE_COLUMNS), keep_outliers)


def salary_impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort with missing midpoints filled by each column's mean."""
    return impute_mean(survey_cohort(spark, source_dir), [m for m, _ in MIDPOINTS])


def salary_knn_impute(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The cohort with missing midpoints filled from the ``k`` most similar rows.

    Similarity is the NaN-aware Euclidean distance over the three midpoints
    present in both rows; see ``tabspark.operators.impute``.
    """
    return impute_knn(survey_cohort(spark, source_dir), [m for m, _ in MIDPOINTS], "response_id", k)


# ---------------------------------------------------------------- profiles

def survey_completeness_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of answered values per canonical column and year."""
    raw = build_survey_merge(spark, source_dir)
    cols = [c for c in RAW_COLUMNS if c not in ("response_id", "Year")]
    return completeness_by_group(raw, ["Year"], cols)


def survey_fill_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with missing text answers set to 'Unknown'; numbers keep nulls."""
    return fill_text(build_survey_merge(spark, source_dir), "Unknown")


def survey_glimpse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw stage: types and first values per column."""
    return glimpse(build_survey_merge(spark, source_dir), ["response_id"])


def survey_sample(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Ten raw rows without replacement, repeatably."""
    raw = build_survey_merge(spark, source_dir)
    return sample_n(raw, n, ["response_id"])


def _multi_counts(raw: DataFrame, col: str, out: str) -> DataFrame:
    pieces = raw.select("Year", F.explode(F.array_distinct(split_pieces(col, ";", trim=True))).alias(out))
    counts = pieces.groupBy("Year", out).agg(F.count(F.lit(1)).alias("respondents"))
    denom = raw.groupBy("Year").agg(F.count(col).alias("_d"))
    return counts.join(F.broadcast(denom), "Year") \
        .select("Year", out, "respondents", (F.col("respondents") / F.col("_d")).alias("share"))


def language_usage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents naming each language, per year, and their share."""
    return _multi_counts(build_survey_merge(spark, source_dir), "LanguageWorkedWith", "language")


def devtype_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents naming each developer role, per year, and their share."""
    return _multi_counts(build_survey_merge(spark, source_dir), "DevType", "role")


def tech_flag_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and flag: rows flagged 'yes' and their share of the year."""
    raw = build_survey_merge(spark, source_dir)
    flags = tech_flags(raw)
    wide = raw.groupBy("Year").agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.count_if(v == "yes").alias(k) for k, v in flags.items()])
    long = wide.unpivot(["Year", "_n"], list(flags), "flag", "yes_rows")
    return long.select("Year", "flag", F.col("yes_rows").cast("bigint").alias("yes_rows"),
                       (F.col("yes_rows") / F.col("_n")).alias("yes_share"))


def salary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact salary quartiles per year (n = 0 and nulls for years without pay)."""
    raw = build_survey_merge(spark, source_dir)
    q = exact_quantiles(raw, ["Year"], "AnnualSalary", *SALARY_QUARTILES)
    years = raw.select("Year").distinct()
    out = years.join(q, "Year", "left")
    return out.select("Year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q25", "q50", "q75")


def salary_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate salary quartiles per year from a mergeable sketch."""
    raw = build_survey_merge(spark, source_dir)
    q = approx_quantiles(raw, ["Year"], "AnnualSalary", *SALARY_QUARTILES)
    years = raw.select("Year").distinct()
    out = years.join(q, "Year", "left")
    return out.select("Year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q25", "q50", "q75")


def salary_box_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of salary per year with any salary."""
    b = box_stats(build_survey_merge(spark, source_dir), ["Year"], "AnnualSalary")
    return b.select("Year", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def survey_salary_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses whose salary lies strictly outside their year's IQR fences."""
    raw = build_survey_merge(spark, source_dir)
    fences = iqr_bounds(raw, ["Year"], "AnnualSalary").select("Year", "lower", "upper")
    joined = raw.join(F.broadcast(fences), "Year")
    s = F.col("AnnualSalary")
    return joined.where((s < F.col("lower")) | (s > F.col("upper"))) \
        .select("response_id", "Year", "AnnualSalary", "lower", "upper")


def _salary_level(raw: DataFrame, group: str, group_expr: Column) -> DataFrame:
    rows = raw.where(F.col("AnnualSalary") > 1).withColumn(group, group_expr)
    med = exact_quantiles(rows, ["Year", group], "AnnualSalary", [0.5], ["median_salary"])
    mean = rows.groupBy("Year", group).agg(F.count(F.lit(1)).alias("rows"),
                                           F.avg("AnnualSalary").alias("mean_salary"))
    out = join_null_safe(mean, med.drop("n"), ["Year", group])
    return out.select("Year", group, F.col("rows").cast("bigint").alias("rows"), "median_salary", "mean_salary")


def salary_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary rows, median and mean per year and recoded education."""
    raw = build_survey_merge(spark, source_dir)
    return _salary_level(raw, "EdLevel", recodes()["EdLevel"])


def gender_pay_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary rows, median and mean per year and gender group."""
    raw = build_survey_merge(spark, source_dir)
    return _salary_level(raw, "gender_grouped", gender_group())


# ---------------------------------------------------------------- cohort diagnostics

def salary_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the cohort's salaries."""
    return histogram(survey_cohort(spark, source_dir), "AnnualSalary", bins)


def salary_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of cohort salaries with Scott's bandwidth."""
    return kernel_density(survey_cohort(spark, source_dir), "AnnualSalary", points)


def survey_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric cohort columns, weak pairs flagged."""
    cohort = survey_cohort(spark, source_dir)
    numeric = [f.name for f in cohort.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name != "response_id"]
    return correlation_pairs(cohort, numeric)


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Normal quantile-quantile points of a column, with the reference line.

    Values are ranked without a global sort: distinct values carry rank
    ranges from bucketed counts.  A range is cut into chunks of bounded length,
    which are spread over the tasks before they expand, so a very common value
    is no burden to one of them.  theoretical = inverse normal of
    ``i / (n + 1)``; line = mean + population sd x theoretical.
    """
    values = distinct_values(df.withColumn("_g", F.lit(0)), ["_g"], value)
    buckets = bucket_offsets(values, ["_g"])
    stats = df.agg(F.count(value).alias("n"), F.avg(value).alias("m"), F.stddev_pop(value).alias("s")).collect()[0]
    n, mean, sd = stats["n"], stats["m"], stats["s"]
    before = Window.partitionBy("_g", "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(buckets.select("_g", "_b", "_off"), ["_g", "_b"]) \
        .withColumn("_start", F.col("_off") + F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + 1) \
        .withColumn("_last", F.col("_start") + F.col("_cnt") - 1)
    chunks = ranked.select(F.explode(F.sequence("_start", "_last", F.lit(QQ_CHUNK).cast("long"))).alias("_from"),
                           "_last", F.col(value).cast("double").alias("sample")).repartition("_from")
    expanded = chunks.select(
        F.explode(F.sequence("_from", F.least("_last", F.col("_from") + QQ_CHUNK - 1))).alias("i"), "sample")
    theo = normal_quantile(F.col("i") / F.lit(n + 1))
    return expanded.select(F.col("i").cast("bigint").alias("i"), "sample", theo.alias("theoretical")) \
        .withColumn("line", F.lit(mean) + F.lit(sd) * F.col("theoretical"))


def salary_qq_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal QQ points of cohort salaries."""
    return qq_points(survey_cohort(spark, source_dir), "AnnualSalary")

"""Pay-table jobs: stored pay pages to one typed pay table, and pay models.

Stages:

* extracted rows (``pay_page_rows``): first-table rows of every page, as text;
* quarantine (``pay_page_rejects``): pages without a usable table;
* pay table (``pay_table``): typed pay, state postal codes and salary tiers,
  stored as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark import presets as P
from tabspark.functions.binning import bin_labels
from tabspark.functions.text import clean_currency
from tabspark.operators.joins import lookup_join
from tabspark.operators.regression import TwoFactorOLS, regression_metrics
from tabspark.operators.sampling import train_test_split
from tabspark.session import stage_path
from tabspark.sources.html_tables import parse_first_table, rejects, table_rows
from tabspark.sources.stages import new_version, read_csv, write_csv, write_parquet
from tabspark.sources.tables import read_table

ROW_COLUMNS = ["page_id", "row_number", "State", "Annual_Salary", "Monthly_Pay", "Weekly_Pay", "Hourly_Wage",
               "Job_Title"]
PAY_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("row_number", T.IntegerType()),
    T.StructField("State", T.StringType()), T.StructField("Annual_Salary", T.LongType()),
    T.StructField("Monthly_Pay", T.LongType()), T.StructField("Weekly_Pay", T.LongType()),
    T.StructField("Hourly_Wage", T.DoubleType()), T.StructField("Job_Title", T.StringType()),
    T.StructField("Abbreviation", T.StringType()), T.StructField("Salary_Tier", T.StringType())])
PAY_COLUMNS = [f.name for f in PAY_SCHEMA.fields]
# Display names of the model's categorical columns, used in term names.
TERM_NAMES = {"State": "State", "Job_Title": "Job Title"}


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "pay_pages", ["page_id", "label", "url", "html"])


def extract_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of a frame of pages (page_id, label, url, html)."""
    parsed = parse_first_table(pages)
    rows = table_rows(parsed.withColumnRenamed("label", "Job_Title"), ["page_id", "Job_Title"], P.PAY_HEADERS)
    return rows.select(*ROW_COLUMNS), rejects(parsed, ["page_id", "url"])


def type_pay_rows(rows: DataFrame) -> DataFrame:
    """Typed pay, postal code of exact US state names, and the salary tier."""
    typed = rows.select(
        "page_id", "row_number", "State",
        clean_currency("Annual_Salary", "bigint").alias("Annual_Salary"),
        clean_currency("Monthly_Pay", "bigint").alias("Monthly_Pay"),
        clean_currency("Weekly_Pay", "bigint").alias("Weekly_Pay"),
        clean_currency("Hourly_Wage", "double").alias("Hourly_Wage"),
        "Job_Title")
    typed = lookup_join(typed, "State", P.STATE_CODES, "Abbreviation")
    return typed.withColumn("Salary_Tier", bin_labels("Annual_Salary", P.SALARY_TIER_EDGES, P.SALARY_TIER_LABELS))


def pay_page_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the first table of every stored pay page, as text."""
    return extract_rows(_pages(spark, source_dir))[0]


def pay_page_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay pages without a usable table, with the reason."""
    return extract_rows(_pages(spark, source_dir))[1]


def pay_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined typed pay table, stored as CSV; rejected pages are quarantined.

    Returns the stored table read back with its declared types.
    """
    rows, bad = extract_rows(_pages(spark, source_dir))
    write_parquet(bad, stage_path(spark, source_dir, "pay_rejects"))
    path = new_version(stage_path(spark, source_dir, "pay_table"))
    write_csv(type_pay_rows(rows).select(*PAY_COLUMNS), path)
    return read_csv(spark, path, PAY_SCHEMA)


def pay_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """State rows and distinct states per job title and salary tier."""
    return pay_table(spark, source_dir).groupBy("Job_Title", "Salary_Tier").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Abbreviation").alias("states"))


def pay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay level per state postal code across all job titles."""
    t = pay_table(spark, source_dir).where(F.col("Abbreviation").isNotNull())
    return t.groupBy("Abbreviation").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("page_id").alias("pages"),
        F.avg(F.col("Annual_Salary").cast("double")).alias("mean_annual"),
        F.min("Annual_Salary").alias("min_annual"), F.max("Annual_Salary").alias("max_annual"))


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = pay_table(spark, source_dir)
    return t.where(F.col("Annual_Salary").isNotNull() & F.col("State").isNotNull()
                   & F.col("Job_Title").isNotNull())


def pay_ols_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of annual pay on state and job title."""
    rows = _model_rows(spark, source_dir)
    return TwoFactorOLS("State", "Job_Title", TERM_NAMES).fit(rows, "Annual_Salary").terms()


def pay_model(spark: SparkSession, source_dir: str, test_frac: float = 0.3) -> DataFrame:
    """Linear model of annual pay on state and job title, scored on a hold-out.

    Levels come from all modelled rows; the model is fitted on the training
    rows and its test mse, rmse, mae and r2 are returned with the split sizes.
    """
    rows = _model_rows(spark, source_dir)
    split = train_test_split(rows, test_frac, ["page_id", "row_number"])
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = TwoFactorOLS("State", "Job_Title", TERM_NAMES).fit(train, "Annual_Salary", levels_from=rows)
    m = regression_metrics(model.predict(test), "Annual_Salary", "prediction")
    n_train = train.count()
    return m.select(F.lit(n_train).cast("bigint").alias("train_rows"), F.col("rows").cast("bigint").alias("test_rows"),
                    "mse", "rmse", "mae", "r2")

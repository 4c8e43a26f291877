"""Salary jobs across sources: tree models of survey salaries, and advertised against reported pay."""

from __future__ import annotations

import json
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark import presets as P
from tabspark.functions.arrays import split_pieces
from tabspark.operators.aggregates import exact_quantiles
from tabspark.operators.encode import text_array
from tabspark.operators.forest import Forest, Settings, bin_rows, fit_forest
from tabspark.operators.joins import lookup_join
from tabspark.operators.regression import term_effects
from tabspark.operators.sampling import train_test_split
from tabspark.plans import pay, survey
from tabspark.session import stage_path
from tabspark.sources import storage
from tabspark.sources.stages import new_version, read_parquet, write_parquet

LABEL = "AnnualSalary"
MIDPOINTS = [name for name, _ in survey.MIDPOINTS]
FLAGS = ["devtype_flags", "category_flags"]
# Trees need a number where an answer is missing.  It lies below every real one, so a single split parts them.
MISSING = -1.0
SEED = 42
TREES = 100


def forest(rows: DataFrame, stage: str) -> Forest:
    """Bootstrapped trees that try all features at each split, grown to a depth of 30 and stored under ``stage``."""
    return fit_forest(bin_rows(with_array(rows), "x", LABEL, new_version(f"{stage}/rows")), Settings(TREES, seed=SEED),
                      f"{stage}/branches")


def with_array(rows: DataFrame) -> DataFrame:
    """``rows`` with the feature vector as the array ``x`` too."""
    return rows.withColumn("x", vector_to_array("features"))


def boosted(trees: int = TREES) -> GBTRegressor:
    """Boosted squared-error trees with common default settings."""
    return GBTRegressor(labelCol=LABEL, maxIter=trees, maxDepth=6, stepSize=0.3, lossType="squared", seed=SEED,
                        cacheNodeIds=True)


MODELS = ("forest", "boosted")


def salary_rows(spark: SparkSession, source_dir: str, outliers: str) -> tuple[DataFrame, list[str]]:
    """Stored cohort rows with a feature vector and their split, and the names of the features."""
    cohort = survey.survey_cohort(spark, source_dir, keep_outliers=outliers == "kept")
    path = new_version(stage_path(spark, source_dir, f"salary_rows_{outliers}"))
    values = F.concat(F.array(*[F.coalesce(c, F.lit(MISSING)) for c in MIDPOINTS]),
                      *[F.map_values(c).cast("array<double>") for c in FLAGS])
    split = train_test_split(cohort, 0.2, ["response_id"])
    write_parquet(split.select("response_id", LABEL, "split", array_to_vector(values).alias("features"),
                               *[F.map_keys(c).alias(c) for c in FLAGS]), path)
    rows = read_parquet(spark, path)
    first = rows.select(*FLAGS).first()
    return rows.drop(*FLAGS), MIDPOINTS + [name for names in first or () for name in names]


def split_counts(model, features: list[str]) -> list[tuple[str, int]]:
    """How many inner nodes of all trees split on each feature that is used."""
    used = Counter(int(number) for number in re.findall(r"If \(feature (\d+) ", model.toDebugString))
    return [(features[number], count) for number, count in used.items()]


def fit_report(predicted: DataFrame) -> DataFrame:
    """Rows, errors and r2 of each split; r2 is null where the target is constant."""
    y, error = F.col("actual"), F.col("residual")
    report = predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(F.min(y) < F.max(y), 1 - F.avg(error * error) / F.var_pop(y)).alias("r2"))
    return report.select("split", "rows", "mae", "rmse", "r2")


def salary_untuned_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """A forest and boosted trees for salary, with outliers removed and kept, on training and test rows.

    The gap between the splits shows how far a model overfits.  Stored beside it are the
    test residuals (``salary_residuals``), the splits per feature of the boosted trees
    (``salary_split_counts``) and the impurity importance of the forest's features
    (``salary_importance``), each with the column ``outliers``.  Without training rows there is no result.
    """
    tables = {outliers: salary_rows(spark, source_dir, outliers) for outliers in ("removed", "kept")}
    jobs = [(name, outliers) for outliers, (rows, _) in tables.items() for name in MODELS
            if not rows.where("split = 'train'").isEmpty()]

    def fitted(job: tuple[str, str]):
        name, outliers = job
        train = tables[outliers][0].where("split = 'train'")
        return boosted().fit(train) if name == "boosted" else forest(train, stage_path(spark, source_dir, f"salary_forest_{outliers}"))

    with ThreadPoolExecutor(max_workers=len(MODELS) * 2) as pool:
        models = dict(zip(jobs, pool.map(fitted, jobs)))
    reports, residuals, counts, importance = [], [], [], []
    for (name, outliers), model in models.items():
        rows, features = tables[outliers]
        predicted = (model.transform(rows) if name == "boosted" else model.predict(with_array(rows), "x")).select(
            "response_id", "split", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"),
            (F.col(LABEL) - F.col("prediction")).alias("residual"))
        reports.append(fit_report(predicted).select(F.lit(name).alias("model"), F.lit(outliers).alias("outliers"), "*"))
        if name == "boosted":
            residuals.append(predicted.where("split = 'test'").drop("split").withColumn("outliers", F.lit(outliers)))
            counts += [(outliers, *row) for row in split_counts(model, features)]
        else:
            importance += [(outliers, *row) for row in zip(features, model.importances())]
    result_schema = "model string, outliers string, split string, rows long, mae double, rmse double, r2 double"
    if not reports:
        return spark.createDataFrame([], result_schema)
    for stage, table in {
            "salary_residuals": reduce(DataFrame.unionByName, residuals),
            "salary_split_counts": spark.createDataFrame(counts, "outliers string, feature string, splits long"),
            "salary_importance": spark.createDataFrame(importance, "outliers string, feature string, importance double"),
    }.items():
        write_parquet(table, new_version(stage_path(spark, source_dir, stage)))
    return spark.createDataFrame(reduce(DataFrame.unionByName, reports).collect(), result_schema)


def state_pay_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median pay that job pages advertise and that survey respondents report, per US state."""
    advertised = pay.type_pay_rows(pay.pay_page_rows(spark, source_dir)) \
        .select("Abbreviation", F.lit("advertised").alias("side"), F.col("Annual_Salary").cast("double").alias("salary"))
    answers = survey.widen(survey.build_survey_merge(spark, source_dir)) \
        .where((F.col("Country") == P.COHORT_COUNTRY) & (F.col(LABEL) > 1))
    reported = lookup_join(answers.select("US_State", LABEL), "US_State", P.STATE_CODES, "Abbreviation") \
        .select("Abbreviation", F.lit("reported").alias("side"), F.col(LABEL).alias("salary"))
    known = advertised.unionByName(reported).where(F.col("Abbreviation").isNotNull())
    medians = exact_quantiles(known, ["Abbreviation", "side"], "salary", [0.5], ["median"])
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    return medians.groupBy("Abbreviation").agg(
        F.coalesce(of("advertised", "n"), F.lit(0)).cast("bigint").alias("advertised_rows"),
        F.coalesce(of("reported", "n"), F.lit(0)).cast("bigint").alias("reported_rows"),
        of("advertised", "median").alias("advertised_median"), of("reported", "median").alias("reported_median")) \
        .withColumn("gap", F.col("reported_median") - F.col("advertised_median"))


def estimate_salaries(wide: DataFrame, model: GBTRegressionModel | None, features: list[str]) -> DataFrame:
    """Expected annual salary of wide survey rows, each from its own answers alone.

    ``features`` are the names that ``salary_rows`` gives for the model's vector.  Answers without a name there count as
    not given; without a model there is no estimate.
    """
    keys = ["response_id", F.col("Year").cast("long").alias("Year")]
    if model is None:
        return wide.select(*keys, F.lit(None).cast("double").alias("estimate"))
    answers = wide.withColumn("gender_grouped", survey.gender_group())
    text = [f.name for f in answers.schema if isinstance(f.dataType, T.StringType) and f.name not in P.COHORT_DROPPED]
    roles = F.coalesce(split_pieces("DevType", ";"), F.array().cast("array<string>"))
    given = F.concat(roles, F.array_compact(F.array(*[F.concat(F.lit(f"{c}_"), c) for c in text])))
    flags = F.transform(F.array(given), lambda own: F.transform(
        text_array(features[len(MIDPOINTS):]), lambda name: F.array_contains(own, name).cast("double")))[0]
    values = F.concat(F.array(*[F.coalesce(c, F.lit(MISSING)) for c in MIDPOINTS]), flags)
    return model.transform(answers.select(*keys, array_to_vector(values).alias("features"))) \
        .select("response_id", "Year", F.col("prediction").alias("estimate"))


def unreported_salary_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salaries to be expected of United States respondents who left the pay question unanswered.

    Boosted trees are fitted to the whole cohort and saved with the names of their features, to score later responses.
    """
    rows, features = salary_rows(spark, source_dir, "removed")
    model = None if rows.isEmpty() else boosted().fit(rows)
    if model is not None:
        path = stage_path(spark, source_dir, "salary_estimator")
        model.write().overwrite().save(f"{path}/model")
        storage.write_note(spark, f"{path}/features", json.dumps(features))
    wide = survey.widen(survey.build_survey_merge(spark, source_dir))
    return estimate_salaries(survey.cohort_candidates(wide).where(F.col(LABEL).isNull()), model, features)


def salary_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each answer moves annual salary when all others are held equal, with standard errors.

    A least-squares fit over the cohort, with missing midpoints filled by their means.
    """
    path = new_version(stage_path(spark, source_dir, "salary_drivers"))
    write_parquet(survey.salary_impute_mean(spark, source_dir), path)
    cohort = read_parquet(spark, path)
    first = cohort.select(*[F.map_keys(c) for c in FLAGS]).first()
    schema = "term string, rows long, coefficient double, std_error double"
    if first is None:
        return spark.createDataFrame([], schema)
    filled = cohort.agg(*[F.count(c).alias(c) for c in MIDPOINTS]).first().asDict()
    numbers = [c for c in MIDPOINTS if filled[c]]
    terms = ["(intercept)", "Year", *numbers, *[f"DevType_{role}" for role in first[0]], *first[1]]
    values = F.concat(F.array(F.lit(1.0), (F.col("Year") - 2018).cast("double"), *numbers),
                      *[F.map_values(c).cast("array<double>") for c in FLAGS], F.array(LABEL))
    return spark.createDataFrame(term_effects(cohort.select(values.alias("values")), "values", terms), schema)

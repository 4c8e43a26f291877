"""Salary models on the survey cohort, and pay by state against plain pandas medians."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tabspark import presets as P
from tabspark.plans import pay, salary, survey
from tabspark.session import stage_path
from tabspark.sources import storage
from tabspark.sources.stages import newest_version
from tests.sqlcheck import assert_same


def test_untuned_models_and_their_diagnostics(spark, small_dir):
    result = salary.salary_untuned_models(spark, small_dir).toPandas().set_index(["model", "outliers", "split"])
    assert len(result) == 8 and (result.mae <= result.rmse).all() and (result.r2 <= 1).all()
    for outliers in ("removed", "kept"):
        n = survey.survey_cohort(spark, small_dir, keep_outliers=outliers == "kept").count()
        for model in ("forest", "boosted"):
            assert result.rows[model, outliers, "test"] == int(np.ceil(0.2 * n))
            assert result.rows[model, outliers, "train"] == n - int(np.ceil(0.2 * n))
    stored = {name: spark.read.parquet(newest_version(spark, stage_path(spark, small_dir, name))).toPandas()
              for name in ("salary_residuals", "salary_split_counts", "salary_importance")}
    residuals = stored["salary_residuals"]
    assert np.allclose(residuals.residual, residuals.actual - residuals.predicted)
    for outliers, rows in residuals.groupby("outliers"):
        assert np.isclose(np.sqrt((rows.residual ** 2).mean()), result.rmse["boosted", outliers, "test"])
    assert (stored["salary_split_counts"].splits > 0).all()
    assert np.allclose(stored["salary_importance"].groupby("outliers").importance.sum(), 1)


def test_boosted_trees_find_a_planted_signal(spark):
    # Made-up rows: pay depends on the first feature alone.
    rows = spark.range(300).select(
        (F.col("id") % 10 * 1000).cast("double").alias(salary.LABEL),
        array_to_vector(F.array((F.col("id") % 10).cast("double"), (F.xxhash64("id") % 7).cast("double"))).alias("features"))
    model = salary.boosted(trees=3).fit(rows)
    counts = dict(salary.split_counts(model, ["signal", "noise"]))
    assert counts["signal"] >= 9 and counts["signal"] > counts.get("noise", 0)
    assert sum(counts.values()) == sum((tree.numNodes - 1) // 2 for tree in model.trees)


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_state_pay_matches_plain_medians(spark, request, which):
    source = request.getfixturevalue(which)
    advertised = pay.pay_table(spark, source).select("Abbreviation", "Annual_Salary").toPandas().dropna()
    answers = survey.survey_wide(spark, source).select("Country", "US_State", "AnnualSalary").toPandas()
    answers = answers[(answers.Country == "United States") & (answers.AnnualSalary > 1)]
    answers = answers.assign(Abbreviation=answers.US_State.map(P.STATE_CODES)).dropna(subset=["Abbreviation"])
    sides = [x.groupby("Abbreviation")[c].agg(["count", "median"])
             for x, c in ((advertised, "Annual_Salary"), (answers, "AnnualSalary"))]
    both = sides[0].join(sides[1], how="outer", lsuffix="_a", rsuffix="_r").reset_index()
    expected = pd.DataFrame({
        "Abbreviation": both.Abbreviation, "advertised_rows": both.count_a.fillna(0), "reported_rows": both.count_r.fillna(0),
        "advertised_median": both.median_a, "reported_median": both.median_r, "gap": both.median_r - both.median_a})
    assert_same(salary.state_pay_comparison(spark, source).toPandas(), expected, ["Abbreviation"])


def test_drivers_equal_a_dense_fit(spark, small_dir):
    cohort = survey.salary_impute_mean(spark, small_dir).toPandas()
    got = {r.term: r for r in salary.salary_drivers(spark, small_dir).collect()}
    columns = {"(intercept)": np.ones(len(cohort)), "Year": cohort.Year.to_numpy(float) - 2018}
    columns |= {c: cohort[c].to_numpy(float) for c in salary.MIDPOINTS if cohort[c].notna().any()}
    columns |= {f"DevType_{k}": cohort.devtype_flags.map(lambda m: float(m[k])).to_numpy() for k in cohort.devtype_flags[0]}
    columns |= {k: cohort.category_flags.map(lambda m: float(m[k])).to_numpy() for k in cohort.category_flags[0]}
    assert got.keys() == columns.keys()
    x, y = np.column_stack(list(columns.values())), cohort.AnnualSalary.to_numpy(float)
    scale = np.maximum(np.linalg.norm(x, axis=0), 1)
    inverse = np.linalg.pinv(x / scale)
    beta, rank = inverse @ y, np.linalg.matrix_rank(x / scale)
    own = np.isclose(np.diag(inverse @ (x / scale)), 1, atol=1e-9)
    variance = ((y - x / scale @ beta) ** 2).sum() / (len(y) - rank) if len(y) > rank else None
    for k, term in enumerate(columns):
        row = got[term]
        assert row.rows == (x[:, k] != 0).sum() and (row.coefficient is not None) == own[k]
        if own[k]:
            assert np.isclose(row.coefficient, beta[k] / scale[k], rtol=1e-5, atol=1e-3)
            if variance is None:
                assert row.std_error is None
            elif len(y) > rank + 3:
                assert np.isclose(row.std_error, np.sqrt(variance * (inverse[k] ** 2).sum()) / scale[k], rtol=1e-4)


def test_estimates_use_each_response_alone(spark, small_dir):
    made = salary.unreported_salary_estimate(spark, small_dir).collect()
    wide = survey.cohort_candidates(survey.survey_wide(spark, small_dir))
    silent = wide.where("AnnualSalary is null")
    assert sorted((r.response_id, r.Year) for r in made) == sorted((r.response_id, r.Year) for r in silent.collect())
    path = stage_path(spark, small_dir, "salary_estimator")
    model, features = GBTRegressionModel.load(f"{path}/model"), json.loads(storage.read_note(spark, f"{path}/features"))
    before = {r.response_id: r.estimate for r in made}
    some = salary.estimate_salaries(silent.where("response_id % 3 = 0"), model, features).collect()
    assert some and all(r.estimate == before[r.response_id] for r in some)
    assert salary.estimate_salaries(silent, None, []).where("estimate is not null").isEmpty()
    # Rows of the cohort itself get the features that the model was fitted on.
    rows, names = salary.salary_rows(spark, small_dir, "removed")
    fitted = {r.response_id: r.prediction for r in model.transform(rows).collect()}
    scored = {r.response_id: r.estimate for r in salary.estimate_salaries(wide, model, features).collect()}
    assert names == features and fitted and all(scored[k] == v for k, v in fitted.items())

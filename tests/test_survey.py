"""Survey jobs against reference SQL, plus properties of the stages and
the statistics that SQL does not state."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabspark.plans import survey
from tabspark.plans import survey_sql as S
from tests.sqlcheck import assert_same, check_sql, duck

SQL_CASES = [
    ("survey_merge", S.SURVEY_MERGE_SQL, None),
    ("survey_tech_flags", S.SURVEY_TECH_FLAGS_SQL, None),
    ("survey_recodes", S.SURVEY_RECODES_SQL, None),
    ("survey_groups", S.SURVEY_GROUPS_SQL, None),
    ("survey_wide", S.SURVEY_WIDE_SQL, None),
    ("survey_years_loaded", S.SURVEY_YEARS_LOADED_SQL, ["Year"]),
    ("survey_year_refresh", S.SURVEY_MERGE_SQL, None),
    ("survey_completeness_by_year", S.SURVEY_COMPLETENESS_BY_YEAR_SQL, ["Year", "column"]),
    ("survey_fill_unknown", S.SURVEY_FILL_UNKNOWN_SQL, None),
    ("salary_quantiles", S.SALARY_QUANTILES_SQL, ["Year"]),
    ("salary_box_by_year", S.SALARY_BOX_BY_YEAR_SQL, ["Year"]),
    ("survey_salary_outliers", S.SURVEY_SALARY_OUTLIERS_SQL, None),
    ("language_usage_by_year", S.LANGUAGE_USAGE_BY_YEAR_SQL, ["Year", "language"]),
    ("devtype_counts_by_year", S.DEVTYPE_COUNTS_BY_YEAR_SQL, ["Year", "role"]),
    ("tech_flag_share_by_year", S.TECH_FLAG_SHARE_BY_YEAR_SQL, ["Year", "flag"]),
    ("salary_by_education", S.SALARY_BY_EDUCATION_SQL, ["Year", "EdLevel"]),
    ("gender_pay_by_year", S.GENDER_PAY_BY_YEAR_SQL, ["Year", "gender_grouped"]),
]


@pytest.mark.parametrize("name,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    source = request.getfixturevalue(which)
    check_sql(getattr(survey, name)(spark, source), source, sql, key)


def test_year_refresh_is_idempotent(spark, odd_dir):
    first = survey.survey_year_refresh(spark, odd_dir, 2021).toPandas()
    second = survey.survey_year_refresh(spark, odd_dir, 2021).toPandas()
    assert_same(first, second)
    assert len(first) == survey.build_survey_merge(spark, odd_dir).count()


def test_sample_is_repeatable(spark, odd_dir):
    a = survey.survey_sample(spark, odd_dir).toPandas()
    b = survey.survey_sample(spark, odd_dir).toPandas()
    assert len(a) == 10
    assert_same(a, b)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    approx = survey.salary_quantiles_approx(spark, odd_dir).toPandas().set_index("Year")
    raw = survey.build_survey_merge(spark, odd_dir).select("Year", "AnnualSalary").toPandas()
    for year, grp in raw.groupby("Year"):
        vals = np.sort(grp.AnnualSalary.dropna().to_numpy())
        n = len(vals)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            got = approx.loc[year, col]
            if n == 0:
                assert got is None or np.isnan(got)
                continue
            ranks = np.nonzero(vals == got)[0] + 1
            assert len(ranks) and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n)


def test_cohort_and_diagnostics(spark, mid_dir):
    cohort = survey.survey_cohort(spark, mid_dir).toPandas()
    assert (cohort.AnnualSalary > 1).all()
    vals = np.sort(cohort.AnnualSalary.to_numpy())
    hist = survey.salary_histogram(spark, mid_dir).toPandas()
    assert len(hist) == 30 and hist.rows.sum() == len(cohort)
    assert hist.lo.iloc[0] == vals[0] and hist.hi.iloc[-1] == vals[-1]
    qq = survey.salary_qq_points(spark, mid_dir).toPandas().sort_values("i")
    assert qq.i.tolist() == list(range(1, len(vals) + 1))
    assert np.allclose(qq["sample"].to_numpy(), vals)
    assert np.isclose(qq.theoretical.iloc[len(qq) // 2], 0.0, atol=0.05)
    dens = survey.salary_density(spark, mid_dir).toPandas()
    h = vals.std(ddof=1) * len(vals) ** -0.2
    x = dens.x.to_numpy()
    brute = np.exp(-0.5 * ((x[:, None] - vals[None, :]) / h) ** 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose(dens.density.to_numpy(), brute, rtol=1e-9)
    corr = survey.survey_correlation(spark, mid_dir).toPandas()
    pair = corr[(corr.a == "AnnualSalary") & (corr.b == "YearsCodeProAvg")].iloc[0]
    sub = cohort[["AnnualSalary", "YearsCodeProAvg"]].dropna()
    assert np.isclose(pair.r, np.corrcoef(sub.AnnualSalary, sub.YearsCodeProAvg)[0, 1])


def test_cohort_keeps_iqr_bounds(spark, odd_dir):
    cohort = survey.survey_cohort(spark, odd_dir).toPandas()
    con = duck(odd_dir)
    wide = con.execute(f"SELECT * FROM ({S.SURVEY_WIDE_SQL}) WHERE Country = 'United States' "
                       "AND Year NOT IN (2017, 2019, 2020) AND AnnualSalary > 1").df()
    q1, q3 = np.quantile(wide.AnnualSalary, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert len(cohort) == ((wide.AnnualSalary >= lo) & (wide.AnnualSalary <= hi)).sum()
    keys = set(cohort.category_flags.iloc[0].keys())
    assert all(k.split("_")[0] for k in keys)
    assert not any(k.startswith("Gender_") for k in keys)


def test_impute_mean(spark, odd_dir):
    filled = survey.salary_impute_mean(spark, odd_dir).toPandas()
    cohort = survey.survey_cohort(spark, odd_dir).toPandas()
    for c in ["YearsCodeProAvg", "OrgSizeAvg", "AgeAvg"]:
        mean = cohort[c].mean()
        assert np.allclose(filled[c].fillna(-1), cohort[c].fillna(mean).fillna(-1))


def _brute_knn_fill(rows: list[dict], cols: list[str], k: int) -> list[dict]:
    """Pairwise kNN imputation in plain Python, the definition itself."""
    means = {}
    for c in cols:
        vals = [r[c] for r in rows if r[c] is not None]
        means[c] = sum(vals) / len(vals) if vals else None
    out = []
    for r in rows:
        filled = dict(r)
        for c in cols:
            if r[c] is not None:
                continue
            cand = []
            for o in rows:
                if o[c] is None:
                    continue
                shared = [x for x in cols if r[x] is not None and o[x] is not None]
                if not shared:
                    continue
                d = math.sqrt(len(cols) / len(shared) * sum((r[x] - o[x]) ** 2 for x in shared))
                cand.append((d, o["id"], o[c]))
            cand.sort(key=lambda t: (t[0], t[1]))
            near = cand[:k]
            filled[c] = sum(v for _, _, v in near) / len(near) if near else means[c]
        out.append(filled)
    return out


def test_knn_impute_matches_pairwise_definition(spark):
    from tabspark.operators.impute import impute_knn

    cols = ["a", "b", "c"]
    # Small invented rows: repeated patterns, repeated rows, equal distances,
    # a row with no coordinates and a column with a single value.
    data = [(1, 1.0, None, 3.0), (2, 1.0, None, 3.0), (3, 2.0, 5.0, None), (4, None, None, None),
            (5, 1.0, 4.0, 3.0), (6, 1.0, 4.0, 3.0), (7, 3.0, 4.0, 1.0), (8, 0.0, 6.0, 5.0),
            (9, 2.0, 5.0, 2.0), (10, None, 5.0, None), (11, 4.0, None, 4.0), (12, 1.0, 4.0, 3.0),
            (13, 2.0, 3.0, 2.0), (14, 0.0, 4.0, 4.0), (15, 5.0, 5.0, 5.0), (15, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(data, "id long, a double, b double, c double")
    got = sorted(impute_knn(df, cols, "id", k=3).collect(), key=lambda r: (r["id"], r["a"] or 0))
    want = sorted(_brute_knn_fill([dict(zip(["id"] + cols, t)) for t in data], cols, 3),
                  key=lambda r: (r["id"], r["a"] or 0))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for c in cols:
            assert g[c] == pytest.approx(w[c]), (g, w)


def test_salary_knn_impute_matches_pairwise(spark, mid_dir):
    cols = ["YearsCodeProAvg", "OrgSizeAvg", "AgeAvg"]
    cohort = survey.survey_cohort(spark, mid_dir).select("response_id", *cols).collect()
    got = survey.salary_knn_impute(spark, mid_dir).select("response_id", *cols).collect()
    rows = [{"id": r["response_id"], **{c: r[c] for c in cols}} for r in cohort]
    want = _brute_knn_fill(rows, cols, 5)

    def key(r):
        return tuple([r["response_id"] if "response_id" in r else r["id"]]
                     + [round(r[c], 9) if r[c] is not None else -1 for c in cols])

    got_keys = sorted(key(r.asDict()) for r in got)
    want_keys = sorted(key(r) for r in want)
    assert got_keys == want_keys

"""Least squares and encodings with very many values, against dense solutions over invented rows."""

import numpy as np
import pandas as pd
import pytest

from tabspark.operators.encode import category_vocabularies, multi_hot_map, one_hot_map, token_vocabulary
from tabspark.operators.regression import TwoFactorOLS, term_effects


def dense(rows: pd.DataFrame, levels: pd.DataFrame) -> dict[str, float]:
    """The least-norm solution over the full indicator matrix."""
    terms = [("(intercept)", np.ones(len(rows)))]
    for c in ("few", "many"):
        terms += [(f"{c}_{v}", (rows[c] == v).to_numpy(float)) for v in sorted(levels[c].unique())[1:]]
    beta = np.linalg.lstsq(np.column_stack([x for _, x in terms]), rows.y.to_numpy(), rcond=None)[0]
    return dict(zip([name for name, _ in terms], beta))


CASES = {
    "connected": [("a", "p", 1.0), ("a", "q", 5.0), ("b", "p", 2.0), ("b", "q", 9.0), ("b", "q", 7.0), ("a", "r", 4.0)],
    "parts that never meet": [("a", "p", 1.0), ("b", "q", 5.0), ("b", "r", 6.0), ("c", "s", 2.0), ("c", "s", 3.0)],
    "smallest values apart": [("a", "q", 10.0), ("b", "p", 50.0), ("b", "r", 60.0), ("c", "q", 20.0)],
    "one row": [("a", "p", 3.0)],
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("left_out", [0, 1])
def test_equals_the_least_norm_solution(spark, name, left_out):
    levels = pd.DataFrame(CASES[name], columns=["few", "many", "y"])
    rows = levels.iloc[:max(1, len(levels) - left_out)]
    known = spark.createDataFrame(levels)
    model = TwoFactorOLS("few", "many").fit(spark.createDataFrame(rows), "y", levels_from=known)
    got, want = {r.term: r.coefficient for r in model.terms().collect()}, dense(rows, levels)
    assert got.keys() == want.keys()
    assert all(np.isclose(got[k], want[k], atol=1e-8) for k in want), (got, want)
    for r in model.predict(known).collect():
        assert np.isclose(r.prediction, want["(intercept)"] + want.get(f"few_{r.few}", 0) + want.get(f"many_{r.many}", 0))


def test_fifty_thousand_values_are_fitted(spark):
    rows = spark.range(200_000).selectExpr(
        "concat('s', id div 50000) as few", "concat('t', lpad(id % 50000, 5, '0')) as many",
        "100.0 * (id div 50000) + (id % 50000) + 7 as y")
    got = {r.term: r.coefficient for r in TwoFactorOLS("few", "many").fit(rows, "y").terms().collect()}
    assert len(got) == 50_003
    assert np.isclose(got["(intercept)"], 7) and np.isclose(got["few_s3"], 300) and np.isclose(got["many_t49999"], 49_999)


def test_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([("a", "p", 1.0), (None, "p", 9.0), ("a", None, 9.0), ("a", "p", None)], "few string, many string, y double")
    assert [tuple(r) for r in TwoFactorOLS("few", "many").fit(rows, "y").terms().collect()] == [("(intercept)", 1.0)]
    assert [tuple(r) for r in TwoFactorOLS("few", "many").fit(rows.limit(0), "y").terms().collect()] == [("(intercept)", 0.0)]


def test_encodings_take_fifty_thousand_values(spark):
    rows = spark.range(50_000).selectExpr("concat('v', id, ';é\"', id % 2) as tags", "concat('k', id) as kind")
    tags, kinds = token_vocabulary(rows, "tags", ";"), category_vocabularies(rows, ["kind"])
    assert len(tags) == 50_002 and len(kinds["kind"]) == 50_000
    some = rows.where("kind in ('k0', 'k77')").select("kind", multi_hot_map("tags", tags, ";").alias("t"), one_hot_map(kinds).alias("k"))
    held = {r.kind: ({k for k, v in r.t.items() if v}, {k for k, v in r.k.items() if v}, len(r.t), len(r.k)) for r in some.collect()}
    assert held == {"k0": ({"v0", 'é"0'}, set(), 50_002, 49_999), "k77": ({"v77", 'é"1'}, {"kind_k77"}, 50_002, 49_999)}


def test_effects_and_errors_equal_the_textbook_formulas(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(300), rng.integers(0, 5, 300), rng.random(300) < 0.3, rng.normal(40, 9, 300)]).astype(float)
    y = x @ [50_000.0, 900.0, -4_000.0, 70.0] + rng.normal(0, 2_000, 300)
    twins = np.column_stack([x, x[:, 2], np.zeros(300), y])  # a flag that always agrees with another, and one nobody has
    rows = spark.createDataFrame([(row.tolist(),) for row in twins], "v array<double>")
    got = term_effects(rows, "v", ["one", "number", "flag", "age", "twin", "nobody"])
    x = np.column_stack([x])
    beta, inverse = np.linalg.lstsq(x, y, rcond=None)[0], np.linalg.inv(x.T @ x)
    error = np.sqrt(((y - x @ beta) ** 2).sum() / (300 - 4) * np.diag(inverse))
    for k in (0, 1, 3):
        assert got[k][1] == (x[:, k] != 0).sum() and np.allclose(got[k][2:], [beta[k], error[k]], rtol=1e-6)
    assert [row[2:] for row in (got[2], got[4], got[5])] == [(None, None)] * 3 and got[5][1] == 0
    assert term_effects(rows.limit(1), "v", ["one", "number", "flag", "age", "twin", "nobody"])[0][3] is None

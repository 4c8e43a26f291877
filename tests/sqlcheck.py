"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["title_basics", "title_ratings", "name_basics", "title_principals", "survey_responses",
          "pay_pages", "digit_images"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].astype(object).where(out[c].notna(), None)
        elif pd.api.types.is_numeric_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rtol: float = 1e-9) -> None:
    """Same columns (in order), same rows in any order, floats within ``rtol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _normalise(actual), _normalise(expected)
    k = key or list(a.columns)
    a = a.sort_values(k, na_position="first").reset_index(drop=True)
    b = b.sort_values(k, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=rtol, atol=1e-9)


def check_sql(spark_df, source_dir: str, sql: str, key: list[str] | None = None) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = duck(source_dir).execute(sql).df()
    assert_same(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns)
                else expected, key)
    return actual


__all__ = ["duck", "assert_same", "check_sql", "np"]

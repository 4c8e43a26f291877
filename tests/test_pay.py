"""Pay-page jobs against an independent brute-force HTML reading."""

from __future__ import annotations

import html as htmllib
import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd

from tabspark import presets as P
from tabspark.plans import pay
from tabspark.sources.stages import newest_version
from tests.sqlcheck import assert_same


class _FirstTable(HTMLParser):
    """Collects the cells of the first table, ignoring comments and scripts."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0
        self.done = False
        self.seen = False
        self.rows: list[list[tuple[str, str]]] = []
        self.cell: list[str] | None = None
        self.kind = None
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if self.in_script:
            return
        if tag == "script":
            self.in_script = True
        elif tag == "table" and not self.done:
            self.seen = True
            self.depth += 1
        elif self.depth and tag == "tr":
            self._close()
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self._close()
            self.cell, self.kind = [], tag

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False
        elif self.depth and tag in ("td", "th"):
            self._close()
        elif self.depth and tag == "table":
            self._close()
            self.depth -= 1
            self.done = True

    def _close(self):
        if self.cell is not None and self.rows:
            self.rows[-1].append((self.kind, "".join(self.cell)))
        self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.in_script:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(htmllib.unescape(f"&{name};"))


def _clean(text: str) -> str:
    return re.sub(r"^[\s ]+|[\s ]+$", "", text)


def brute_rows(pages: pd.DataFrame):
    rows, rejects = [], []
    for page in pages.itertuples():
        doc = page.html or ""
        if not doc.strip(" \t\n\r\f\v "):
            rejects.append((page.page_id, page.url, "empty"))
            continue
        parser = _FirstTable()
        parser.feed(doc)
        parser._close()
        if not parser.seen:
            rejects.append((page.page_id, page.url, "no_table"))
            continue
        trs = parser.rows
        headers = [_clean(t) for k, t in trs[0] if k == "th"] if trs else []
        data = [[_clean(t) for k, t in r if k == "td"] for r in trs[1:]]
        if any(len(r) > len(headers) for r in data):
            rejects.append((page.page_id, page.url, "row_too_wide"))
            continue
        for i, r in enumerate(data, 1):
            out = {"page_id": page.page_id, "row_number": i}
            for h, c in P.PAY_HEADERS.items():
                j = headers.index(h) if h in headers else None
                out[c] = r[j] if j is not None and j < len(r) else None
            out["Job_Title"] = page.label
            rows.append(out)
    return (pd.DataFrame(rows, columns=pay.ROW_COLUMNS),
            pd.DataFrame(rejects, columns=["page_id", "url", "reason"]))


def test_rows_and_rejects_match_brute_force(spark, mid_dir, odd_dir):
    for source in (odd_dir, mid_dir):
        pages = spark.read.parquet(f"{source}/pay_pages.parquet").toPandas()
        want_rows, want_rejects = brute_rows(pages)
        got_rows = pay.pay_page_rows(spark, source).toPandas()
        got_rejects = pay.pay_page_rejects(spark, source).toPandas()
        assert_same(got_rejects, want_rejects, ["page_id"])
        assert_same(got_rows, want_rows, ["page_id", "row_number"])


def test_pay_table_types_and_round_trip(spark, odd_dir):
    table = pay.pay_table(spark, odd_dir).toPandas()
    rows = pay.pay_page_rows(spark, odd_dir).toPandas()
    assert len(table) == len(rows)

    def money(x, whole=True):
        if x is None:
            return None
        t = x.replace("$", "").replace(",", "")
        pattern = r"^[+-]?[0-9]+$" if whole else r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
        return float(t) if re.match(pattern, t.strip()) else None

    merged = rows.merge(table, on=["page_id", "row_number"], suffixes=("_raw", ""))
    for c in ["Annual_Salary", "Monthly_Pay", "Weekly_Pay"]:
        want = merged[c + "_raw"].map(money)
        assert np.allclose(merged[c].astype(float).fillna(-1), want.astype(float).fillna(-1))
    want = merged["Hourly_Wage_raw"].map(lambda x: money(x, whole=False))
    assert np.allclose(merged.Hourly_Wage.fillna(-1), want.astype(float).fillna(-1))
    assert (merged.Abbreviation.fillna("") == merged.State.map(P.STATE_CODES).fillna("")).all()
    inferred = spark.read.options(header=True, inferSchema=True, multiLine=True, escape='"') \
        .csv(newest_version(spark, pay.stage_path(spark, odd_dir, "pay_table"))).toPandas()
    assert len(inferred) == len(table)


def test_tiers():
    edges, labels = P.SALARY_TIER_EDGES, P.SALARY_TIER_LABELS
    assert labels[0] == "<60K" and labels[-1] == ">160K" and len(edges) == len(labels) + 1
    assert math.isinf(edges[-1])


def test_ols_coefficients_match_least_squares(spark, odd_dir):
    coefs = pay.pay_ols_coefficients(spark, odd_dir).toPandas().set_index("term").coefficient
    t = pay.pay_table(spark, odd_dir).toPandas()
    t = t[t.Annual_Salary.notna() & t.State.notna() & t.Job_Title.notna()]
    x = pd.get_dummies(t[["State", "Job_Title"]].rename(columns={"Job_Title": "Job Title"}),
                       drop_first=True).astype(float)
    x.insert(0, "(intercept)", 1.0)
    beta = np.linalg.lstsq(x.to_numpy(), t.Annual_Salary.astype(float).to_numpy(), rcond=None)[0]
    want = pd.Series(beta, index=x.columns)
    assert set(want.index) == set(coefs.index)
    fitted_a = x.to_numpy() @ coefs[x.columns].to_numpy()
    fitted_b = x.to_numpy() @ want.to_numpy()
    assert np.allclose(fitted_a, fitted_b, rtol=1e-6, atol=1e-3)
    assert np.linalg.norm(coefs) <= np.linalg.norm(want) * (1 + 1e-6)


def test_pay_model_laws(spark, odd_dir):
    m = pay.pay_model(spark, odd_dir).toPandas().iloc[0]
    assert np.isclose(m.rmse ** 2, m.mse)
    n = pay.pay_table(spark, odd_dir).where("Annual_Salary IS NOT NULL AND State IS NOT NULL "
                                            "AND Job_Title IS NOT NULL").count()
    assert m.train_rows + m.test_rows == n and m.test_rows == math.ceil(0.3 * n - 1e-9)


def test_tiers_and_states_equal_plain_grouping(spark, small_dir):
    table = pay.pay_table(spark, small_dir).toPandas()
    tiers = {(r.Job_Title, r.Salary_Tier): (r.rows, r.states) for r in pay.pay_tier_counts(spark, small_dir).collect()}
    want = table.groupby(["Job_Title", "Salary_Tier"], dropna=False).agg(rows=("page_id", "size"), states=("Abbreviation", "nunique"))
    none = lambda x: x if isinstance(x, str) else None
    assert tiers == {(none(a), none(b)): (r.rows, r.states) for (a, b), r in zip(want.index, want.itertuples())}
    states = {r.Abbreviation: r for r in pay.pay_by_state(spark, small_dir).collect()}
    assert set(states) == set(table.Abbreviation.dropna())
    for state, rows in table.groupby("Abbreviation"):
        got, money = states[state], rows.Annual_Salary.dropna().astype(float)
        assert (got.rows, got.pages, got.min_annual, got.max_annual) == (len(rows), rows.page_id.nunique(), money.min(), money.max())
        assert math.isclose(got.mean_annual, money.mean())

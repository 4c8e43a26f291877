"""Reference SQL (DuckDB dialect) for the survey jobs.

The statements are assembled once, at import, from the same presets the
Spark jobs use, and state what each job returns over the ``survey_responses``
view.  The test suite compares the Spark results against them.
"""

import re

from tabspark import presets as P
from tabspark.functions.text import flag_column_name

_CANONICAL_TEXT = P.SURVEY_TEXT_COLUMNS


def _harmonised_column(name: str) -> str:
    whens = []
    for year in P.SURVEY_YEARS:
        src = P.SURVEY_RENAMES[year].get(name, name)
        whens.append(f"WHEN {year} THEN {src}")
    return f"CASE survey_year {' '.join(whens)} END AS {name}"


def _salary_column() -> str:
    whens = []
    for year in P.SURVEY_YEARS:
        src = P.SURVEY_RENAMES[year].get("AnnualSalary")
        whens.append(f"WHEN {year} THEN {src if src else 'NULL'}")
    return f"CAST(CASE survey_year {' '.join(whens)} END AS DOUBLE) AS AnnualSalary"


def _mid(col: str) -> str:
    return f"list_avg(list_transform(regexp_extract_all({col}, '(\\d+)', 1), lambda x: CAST(x AS DOUBLE)))"


# The harmonised raw stage: one canonical row per response of 2017-2023.
SURVEY_MERGE_SQL = f"""
SELECT *, {_mid('YearsCodePro')} AS YearsCodeProAvg, {_mid('OrgSize')} AS OrgSizeAvg, {_mid('Age')} AS AgeAvg
FROM (
  SELECT response_id, CAST(survey_year AS BIGINT) AS Year,
         {', '.join(_harmonised_column(c) for c in _CANONICAL_TEXT)},
         {_salary_column()}
  FROM survey_responses WHERE survey_year BETWEEN 2017 AND 2023)
"""


def _bounded(keyword: str) -> str:
    return "(?i)\\b" + re.escape(keyword).replace("'", "''") + "\\b"


def _flag(col: str, keywords: list[str]) -> str:
    cond = " OR ".join(f"regexp_matches({col}, '{_bounded(k)}')" for k in keywords)
    return f"CASE WHEN coalesce({cond}, false) THEN 'yes' ELSE 'no' END"


_FLAG_EXPRS = [(flag_column_name(kw), _flag(col, [kw])) for col, kws in P.TECH_KEYWORDS for kw in kws]
_AWS_EXPR = _flag("PlatformWorkedWith", P.AWS_SYNONYMS)

# Yes/no keyword flags per response.
SURVEY_TECH_FLAGS_SQL = f"""
SELECT response_id, {', '.join(f'{e} AS {n}' for n, e in _FLAG_EXPRS)}, {_AWS_EXPR} AS aws
FROM ({SURVEY_MERGE_SQL})
"""


def _recode(col: str, rules: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN regexp_matches({col}, '(?i){p}') THEN '{label}'" for p, label in rules)
    return f"CASE {whens} ELSE {col} END"


_GENDER_RECODE = "CASE Gender " + " ".join(
    f"WHEN '{a}' THEN '{b}'" for a, b in P.GENDER_EXACT.items()) + " ELSE Gender END"
_RECODES = {"EdLevel": _recode("EdLevel", P.EDUCATION_RULES),
            "Employment": _recode("Employment", P.EMPLOYMENT_RULES),
            "Country": _recode("Country", P.COUNTRY_RULES),
            "Gender": _GENDER_RECODE}

# Recoded education, employment, country and gender.
SURVEY_RECODES_SQL = f"""
SELECT response_id, {', '.join(f'{e} AS {n}' for n, e in _RECODES.items())}
FROM ({SURVEY_MERGE_SQL})
"""


def _contains_any(col: str, needles: list[str]) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), '{n.lower()}')" for n in needles) + ")"


_GENDER_GROUP = ("CASE " + " ".join(f"WHEN coalesce({_contains_any('Gender', n)}, false) THEN '{label}'"
                                    for n, label in P.GENDER_GROUPS) + f" ELSE '{P.GENDER_DEFAULT}' END")
_SEXUALITY_GROUP = ("CASE " + " ".join(f"WHEN {_contains_any('Sexuality', n)} THEN '{label}'"
                                       for n, label in P.SEXUALITY_GROUPS) + " END")
_NO_ANSWER = ", ".join("'" + v.replace("'", "''") + "'" for v in P.ETHNICITY_NO_ANSWER)
_ETHNICITY_GROUP = (f"CASE WHEN {_contains_any('Ethnicity', P.ETHNICITY_MAJORITY)} THEN 'non-minority' "
                    f"WHEN Ethnicity IS NULL OR Ethnicity IN ({_NO_ANSWER}) THEN NULL ELSE 'minority' END")

# Coarse demographic groups.
SURVEY_GROUPS_SQL = f"""
SELECT response_id, {_GENDER_GROUP} AS gender_grouped, {_SEXUALITY_GROUP} AS sexuality_grouped,
       {_ETHNICITY_GROUP} AS ethnicity_grouped
FROM ({SURVEY_MERGE_SQL})
"""

_RAW_COLS = (["response_id", "Year"] + _CANONICAL_TEXT + ["AnnualSalary", "YearsCodeProAvg", "OrgSizeAvg", "AgeAvg"])

# The wide stage: recoded raw columns, flags, groups and aws.
SURVEY_WIDE_SQL = f"""
SELECT {', '.join(f'{_RECODES[c]} AS {c}' if c in _RECODES else c for c in _RAW_COLS)},
       {', '.join(f'{e} AS {n}' for n, e in _FLAG_EXPRS)},
       {_SEXUALITY_GROUP} AS sexuality_grouped, {_ETHNICITY_GROUP} AS ethnicity_grouped, {_AWS_EXPR} AS aws
FROM ({SURVEY_MERGE_SQL})
"""

# Rows and salary rows per survey year, with a load status.
SURVEY_YEARS_LOADED_SQL = f"""
WITH y AS (SELECT CAST(range AS BIGINT) AS Year FROM range(2017, 2024)),
c AS (SELECT Year, count(*) AS rows, count(AnnualSalary) AS salary_rows FROM ({SURVEY_MERGE_SQL}) GROUP BY Year)
SELECT y.Year, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.salary_rows, 0) AS BIGINT) AS salary_rows,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM y LEFT JOIN c ON y.Year = c.Year
"""

_PROFILE_COLS = _RAW_COLS[2:]

# Percentage of answered values per canonical column and year.
SURVEY_COMPLETENESS_BY_YEAR_SQL = f"""
WITH r AS ({SURVEY_MERGE_SQL})
{' UNION ALL '.join(f"SELECT Year, '{c}' AS column, round_even(100.0 * count({c}) / count(*), 1) AS pct_present FROM r GROUP BY Year" for c in _PROFILE_COLS)}
"""

# Raw rows with text nulls replaced by 'Unknown'.
SURVEY_FILL_UNKNOWN_SQL = f"""
SELECT response_id, Year, {', '.join(f"coalesce({c}, 'Unknown') AS {c}" for c in _CANONICAL_TEXT)},
       AnnualSalary, YearsCodeProAvg, OrgSizeAvg, AgeAvg
FROM ({SURVEY_MERGE_SQL})
"""

# Exact salary quartiles per year.
SALARY_QUANTILES_SQL = f"""
SELECT Year, count(AnnualSalary) AS n,
       quantile_cont(AnnualSalary, 0.25) AS q25, quantile_cont(AnnualSalary, 0.5) AS q50,
       quantile_cont(AnnualSalary, 0.75) AS q75
FROM ({SURVEY_MERGE_SQL}) GROUP BY Year
"""

# Box-plot numbers of salary per year.
SALARY_BOX_BY_YEAR_SQL = f"""
WITH r AS ({SURVEY_MERGE_SQL}),
q AS (SELECT Year, count(AnnualSalary) AS n, quantile_cont(AnnualSalary, 0.25) AS q1,
             quantile_cont(AnnualSalary, 0.5) AS median, quantile_cont(AnnualSalary, 0.75) AS q3
      FROM r WHERE AnnualSalary IS NOT NULL GROUP BY Year),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.Year, f.n, f.q1, f.median, f.q3,
       min(r.AnnualSalary) FILTER (WHERE r.AnnualSalary >= f.lo) AS lower_whisker,
       max(r.AnnualSalary) FILTER (WHERE r.AnnualSalary <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE r.AnnualSalary < f.lo OR r.AnnualSalary > f.hi) AS outliers
FROM f JOIN r ON r.Year = f.Year AND r.AnnualSalary IS NOT NULL
GROUP BY f.Year, f.n, f.q1, f.median, f.q3
"""

# Responses outside their year's IQR fences.
SURVEY_SALARY_OUTLIERS_SQL = f"""
WITH r AS ({SURVEY_MERGE_SQL}),
q AS (SELECT Year, quantile_cont(AnnualSalary, 0.25) AS q1, quantile_cont(AnnualSalary, 0.75) AS q3
      FROM r WHERE AnnualSalary IS NOT NULL GROUP BY Year)
SELECT r.response_id, r.Year, r.AnnualSalary, q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper
FROM r JOIN q ON r.Year = q.Year
WHERE r.AnnualSalary < q.q1 - 1.5 * (q.q3 - q.q1) OR r.AnnualSalary > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def _multi_counts_sql(col: str, out: str) -> str:
    return f"""
WITH r AS ({SURVEY_MERGE_SQL}),
p AS (SELECT DISTINCT rowid_ AS rid, Year, trim(piece) AS {out}
      FROM (SELECT row_number() OVER () AS rowid_, Year, unnest(string_split({col}, ';')) AS piece
            FROM r WHERE {col} IS NOT NULL)
      WHERE trim(piece) <> ''),
d AS (SELECT Year, count({col}) AS den FROM r GROUP BY Year)
SELECT p.Year, p.{out}, count(*) AS respondents, count(*) / any_value(d.den) AS share
FROM p JOIN d ON p.Year = d.Year GROUP BY p.Year, p.{out}
"""


# Respondents per language and year.
LANGUAGE_USAGE_BY_YEAR_SQL = _multi_counts_sql("LanguageWorkedWith", "language")
# Respondents per developer role and year.
DEVTYPE_COUNTS_BY_YEAR_SQL = _multi_counts_sql("DevType", "role")

# Share of rows flagged per technology keyword and year.
TECH_FLAG_SHARE_BY_YEAR_SQL = f"""
WITH r AS ({SURVEY_MERGE_SQL}),
f AS (SELECT Year, {', '.join(f'{e} AS {n}' for n, e in _FLAG_EXPRS)}, {_AWS_EXPR} AS aws FROM r)
{' UNION ALL '.join(f"SELECT Year, '{n}' AS flag, CAST(count(*) FILTER (WHERE {n} = 'yes') AS BIGINT) AS yes_rows, count(*) FILTER (WHERE {n} = 'yes') / count(*) AS yes_share FROM f GROUP BY Year" for n in [n for n, _ in _FLAG_EXPRS] + ['aws'])}
"""


def _salary_level_sql(group: str, expr: str) -> str:
    return f"""
WITH r AS (SELECT Year, {expr} AS {group}, AnnualSalary FROM ({SURVEY_MERGE_SQL}) WHERE AnnualSalary > 1)
SELECT Year, {group}, count(*) AS rows, quantile_cont(AnnualSalary, 0.5) AS median_salary,
       avg(AnnualSalary) AS mean_salary
FROM r GROUP BY Year, {group}
"""


# Salary level per year and recoded education.
SALARY_BY_EDUCATION_SQL = _salary_level_sql("EdLevel", _RECODES["EdLevel"])
# Salary level per year and gender group.
GENDER_PAY_BY_YEAR_SQL = _salary_level_sql("gender_grouped", _GENDER_GROUP)

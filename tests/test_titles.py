"""Title jobs against reference SQL, plus the properties SQL cannot state."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabspark.operators.joins import hot_keys
from tabspark.plans import titles
from tabspark.plans import titles_sql as S
from tabspark.sources.stages import newest_version
from tests.sqlcheck import check_sql

SQL_CASES = [
    ("title_merge", S.TITLE_MERGE_SQL, ["tconst"]),
    ("cast_experience", S.CAST_EXPERIENCE_SQL, ["tconst"]),
    ("person_credit_frequency", S.PERSON_CREDIT_FREQUENCY_SQL, ["name"]),
    ("cast_experience_by_person_id", S.CAST_EXPERIENCE_BY_PERSON_ID_SQL, ["tconst"]),
    ("merged_titles_head", S.MERGED_TITLES_HEAD_SQL, ["tconst"]),
    ("top_voted_titles", S.TOP_VOTED_TITLES_SQL, ["rank"]),
    ("top_credited_people", S.TOP_CREDITED_PEOPLE_SQL, ["rank"]),
    ("title_genres_long", S.TITLE_GENRES_LONG_SQL, ["tconst", "pos"]),
    ("cast_partnerships", S.CAST_PARTNERSHIPS_SQL, ["nconst_a", "nconst_b"]),
    ("cast_track_record", S.CAST_TRACK_RECORD_SQL, None),
    ("genre_rating_summary", S.GENRE_RATING_SUMMARY_SQL, ["genre"]),
]


@pytest.mark.parametrize("name,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    source = request.getfixturevalue(which)
    check_sql(getattr(titles, name)(spark, source), source, sql, key)


def test_flagship_counts_and_laws(spark, odd_dir):
    df = titles.cast_experience(spark, odd_dir).toPandas()
    assert df.tconst.is_unique
    assert set(df.experienced_actors_likert) <= {1, 2, 3, 4, 5}
    no_cast = df[~df.has_cast]
    assert (no_cast.experienced_actor_count == 0).all() and (no_cast.experienced_actors_likert == 1).all()


def test_typed_basics(spark, odd_dir):
    typed = titles.typed_title_basics(spark, odd_dir)
    assert [t for _, t in typed.dtypes] == ["string", "string", "string", "string", "int", "int", "int", "int",
                                            "array<string>", "boolean"]
    raw = spark.read.parquet(f"{odd_dir}/title_basics.parquet")
    assert typed.count() == raw.count()
    bad = typed.where("bad_runtime").count()
    expected = raw.where(~F.col("runtimeMinutes").isin("\\N", "") & ~F.trim("runtimeMinutes").rlike("^[0-9]+$")).count()
    assert bad == expected


def test_dump_validation_has_all_checks(spark, odd_dir):
    df = titles.title_dump_validation(spark, odd_dir).toPandas()
    assert len(df) == 24
    got = df.set_index(["dump", "check"]).rows
    raw = spark.read.parquet(f"{odd_dir}/title_principals.parquet")
    assert got[("title_principals", "rows")] == raw.count()
    assert got[("title_principals", "duplicate_rows")] == raw.count() - raw.distinct().count()
    assert got[("title_ratings", "bad_runtime")] == 0


def test_features_and_bins(spark, mid_dir):
    feats = titles.title_features(spark, mid_dir)
    pdf = feats.toPandas()
    assert pdf.rating_bin.between(0, 9).all()
    assert pdf.runtimeMinutes.notna().all()
    assert (pdf.actor_names.notna()).all()
    counts = titles.rating_bin_counts(spark, mid_dir).toPandas()
    assert counts.titles.sum() == len(pdf)
    keys = set(pdf.genre_flags.iloc[0].keys())
    assert all(set(m.keys()) == keys for m in pdf.genre_flags)


def test_sample_split_and_folds(spark, mid_dir):
    n = titles.title_features(spark, mid_dir).count()
    sample = titles.title_sample_fraction(spark, mid_dir).toPandas()
    assert len(sample) == round(0.05 * n) and sample.tconst.is_unique
    again = titles.title_sample_fraction(spark, mid_dir).toPandas()
    assert set(sample.tconst) == set(again.tconst)
    split = titles.title_train_test_split(spark, mid_dir).toPandas()
    assert (split.split == "test").sum() == math.ceil(n / 5) and len(split) == n
    folds = titles.title_kfold(spark, mid_dir).toPandas()
    sizes = folds.fold.value_counts()
    assert len(folds) == (split.split == "train").sum() and sizes.max() - sizes.min() <= 1
    capped = titles.title_stratified_cap(spark, mid_dir, cap=100).toPandas()
    full = titles.title_features(spark, mid_dir).groupBy("rating_bin").count().toPandas()
    for _, row in full.iterrows():
        assert (capped.rating_bin == row.rating_bin).sum() == min(row["count"], 100)


def test_split_ignores_partitioning(spark, mid_dir):
    from tabspark.operators.sampling import train_test_split
    feats = titles.title_features(spark, mid_dir).select("tconst")
    a = train_test_split(feats, 0.2, ["tconst"]).where("split = 'test'").toPandas()
    b = train_test_split(feats.repartition(7), 0.2, ["tconst"]).where("split = 'test'").toPandas()
    assert set(a.tconst) == set(b.tconst)


def test_a_result_outlives_other_jobs(spark, odd_dir):
    held = titles.title_merge(spark, odd_dir)
    before = sorted(held.collect(), key=str)
    titles.title_features(spark, odd_dir)
    titles.cast_experience(spark, odd_dir)
    titles.title_merge(spark, odd_dir)
    assert sorted(held.collect(), key=str) == before
    stage = titles.stage_path(spark, odd_dir, "title_merged")
    assert spark.read.parquet(newest_version(spark, stage)).count() == len(before)
    assert newest_version(spark, stage + "-unknown") is None


def test_hot_keys_are_those_with_a_large_share(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 30 + [(None,)] * 40 + [(str(i),) for i in range(20)], "k string")
    assert hot_keys(df, "k", 0.2) == ["a", "b"]
    assert hot_keys(df.limit(0), "k") == []


def test_glimpse(spark, odd_dir):
    g = titles.title_glimpse(spark, odd_dir).toPandas()
    assert list(g.column) == titles.MERGED_COLUMNS
    assert g.position.tolist() == list(range(1, 9))
    first = g[g.column == "tconst"].iloc[0]
    assert first["sample"].count(", ") == min(first["rows"], 5) - 1


def test_refresh_lists_what_differs(spark, tmp_path):
    schema = "tconst string, averageRating float, genres string"
    earlier = [("a", 1.0, None), ("b", 2.0, "x"), ("c", 3.0, "x"), ("d", None, "y"), ("d", 4.0, "y")]
    newer = [("a", 1.0, None), ("b", 2.5, None), ("d", 4.0, "y"), ("d", None, "y"), ("e", 5.0, "z")]
    first = titles.refresh_titles(spark, spark.createDataFrame(earlier, schema), str(tmp_path))
    second = titles.refresh_titles(spark, spark.createDataFrame(newer, schema), str(tmp_path))
    again = titles.refresh_titles(spark, spark.createDataFrame(newer, schema), str(tmp_path))
    assert {tuple(r) for r in first.collect()} == {(k, "added", None) for k in "abcd"}
    assert {r.tconst: (r.change, r.changed_columns) for r in second.collect()} == {
        "b": ("changed", ["averageRating", "genres"]), "c": ("removed", None), "e": ("added", None)}
    assert again.isEmpty()
    stored = spark.read.parquet(newest_version(spark, str(tmp_path))).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(newer, key=str)

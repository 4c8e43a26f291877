"""Film title jobs: merge the four title dumps, build features, score casts.

Stages:

* merged (``title_merge``): one row per rated title with its cast size and
  cast names, stored as Parquet;
* augmented (``title_features``): rating bin, genre flags and cast
  experience, on titles with a runtime, stored as Parquet.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs that need a stage rebuild it from the tables and store a new copy under the
session's shared folder (see ``tabspark.session.stage_path``); reading the
stored copy back also cuts the lineage for the steps that follow.  Jobs that
need no cast read the ratings and basics alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.functions.arrays import split_explode, split_pieces
from tabspark.functions.binning import clamped_floor
from tabspark.functions.text import all_digits_int, coerce_numeric
from tabspark.operators.aggregates import glimpse
from tabspark.operators.changes import table_changes
from tabspark.operators.encode import multi_hot_map, token_vocabulary
from tabspark.operators.joins import member_experience, skew_join
from tabspark.operators.sampling import (
    kfold_assign, sample_fraction, stratified_cap, train_test_split,
)
from tabspark.session import stage_path
from tabspark.sources.stages import new_version, newest_version, read_parquet, write_parquet
from tabspark.sources.tables import read_dump, read_table

# Cast lists are display names joined with this separator.
CAST_SEP = ", "
# Members with more earlier titles than this are veterans.
VETERAN_TITLES = 10
GENRE_SEP = ","
# Per-class cap of the balanced sample: sample_size 50,000 // 10 classes.
CLASS_CAP = 50000 // 10

MERGED_COLUMNS = ["tconst", "averageRating", "numVotes", "primaryTitle", "runtimeMinutes",
                  "genres", "num_actors", "actor_names"]
FEATURE_COLUMNS = ["tconst", "primaryTitle", "runtimeMinutes", "numVotes", "rating_bin", "num_actors",
                   "actor_names", "genre_flags", "experienced_actor_count", "experienced_actors_likert"]


# ---------------------------------------------------------------- reading

def typed_basics(basics: DataFrame) -> DataFrame:
    """Declared types for the basics dump: integer years and runtime, genre lists.

    Integers come from text that is all digits after trimming; anything else
    is null, and ``bad_runtime`` marks runtime text that was present but
    unreadable.  Text columns are kept as stored.
    """
    runtime = all_digits_int("runtimeMinutes")
    return basics.select(
        "tconst", "titleType", "primaryTitle", "originalTitle",
        all_digits_int("isAdult").alias("isAdult"),
        all_digits_int("startYear").alias("startYear"),
        all_digits_int("endYear").alias("endYear"),
        runtime.alias("runtimeMinutes"),
        split_pieces("genres", GENRE_SEP).alias("genres"),
        (F.col("runtimeMinutes").isNotNull() & runtime.isNull()).alias("bad_runtime"))


def typed_title_basics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The basics dump with declared types, stored as a Parquet stage."""
    typed = typed_basics(read_dump(spark, source_dir, "title_basics"))
    path = new_version(stage_path(spark, source_dir, "typed_title_basics"))
    write_parquet(typed, path)
    return read_parquet(spark, path)


def title_genres_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ``(tconst, pos, genre)`` row per genre piece of each title."""
    basics = read_dump(spark, source_dir, "title_basics", ["tconst", "genres"])
    return split_explode(basics, ["tconst"], "genres", GENRE_SEP, out="genre", pos="pos")


def title_dump_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, repeat, orphan and bad-runtime counts for each title dump.

    24 rows: four dumps times six checks.  Keys compare as stored.  Each
    check is a small aggregate; they are unioned into one result.
    """
    basics = read_table(spark, source_dir, "title_basics")
    ratings = read_table(spark, source_dir, "title_ratings")
    names = read_table(spark, source_dir, "name_basics")
    principals = read_table(spark, source_dir, "title_principals")
    keys = {"title_basics": ["tconst"], "title_ratings": ["tconst"],
            "name_basics": ["nconst"], "title_principals": ["tconst", "ordering"]}
    dumps = {"title_basics": basics, "title_ratings": ratings, "name_basics": names,
             "title_principals": principals}
    title_keys = basics.select("tconst")
    parts = []

    def one(dump: str, check: str, value: DataFrame) -> DataFrame:
        return value.select(F.lit(dump).alias("dump"), F.lit(check).alias("check"),
                            F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("rows"))

    zero = spark.range(1).select(F.lit(0).cast("bigint").alias("v"))
    for dump, df in dumps.items():
        parts.append(one(dump, "rows", df.agg(F.count(F.lit(1)).alias("v"))))
        parts.append(one(dump, "duplicate_rows", df.groupBy(*df.columns).count()
                         .agg(F.sum(F.col("count") - 1).alias("v"))))
        parts.append(one(dump, "repeated_keys", df.groupBy(*keys[dump]).count()
                         .agg(F.sum(F.col("count") - 1).alias("v"))))
        if dump in ("title_ratings", "title_principals"):
            orphan = df.select("tconst").join(title_keys, "tconst", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        else:
            orphan = zero
        parts.append(one(dump, "orphan_title", orphan))
        if dump == "title_principals":
            person = df.select("nconst").join(names.select("nconst"), "nconst", "left_anti") \
                .agg(F.count(F.lit(1)).alias("v"))
        else:
            person = zero
        parts.append(one(dump, "orphan_person", person))
        if dump == "title_basics":
            rt = F.col("runtimeMinutes")
            bad = df.agg(F.count_if(~rt.isin("\\N", "") & ~F.trim(rt).rlike(r"^[0-9]+$")).alias("v"))
        else:
            bad = zero
        parts.append(one(dump, "bad_runtime", bad))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- merging

def rated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per title present in both ratings and basics, without its cast."""
    return ratings.select("tconst", "averageRating", "numVotes").join(
        basics.select("tconst", "primaryTitle",
                      coerce_numeric("runtimeMinutes", "double").alias("runtimeMinutes"), "genres"),
        "tconst")


def merge_titles(basics: DataFrame, ratings: DataFrame, names: DataFrame,
                 principals: DataFrame) -> DataFrame:
    """One row per title present in both ratings and basics, with its cast.

    Credits are principal rows whose person has a name row; repeated credit
    rows count each time.  ``num_actors`` counts credits (null without any);
    ``actor_names`` joins the credits' non-null names with ', ' in credit
    order (ties by person id), '' when all names are null.

    Credits are first cut to the merged titles (a semi join on the title),
    then joined to names.  That join is skew-aware, since one person can
    hold a large share of all credits.  Aggregating per title before the
    final join keeps the join one-to-one.
    """
    titles = rated_titles(basics, ratings)
    credits = principals.select("tconst", "ordering", "nconst") \
        .join(titles.select("tconst"), "tconst", "left_semi")
    named = skew_join(credits, names.select("nconst", "primaryName"), "nconst", "inner")
    cast = named.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("num_actors"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("ordering", "nconst", "primaryName"))),
                        lambda s: s["primaryName"]),
            CAST_SEP).alias("actor_names"))
    return titles.join(cast, "tconst", "left").select(*MERGED_COLUMNS)


def _rated_dumps(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_dump(spark, source_dir, "title_basics", ["tconst", "primaryTitle", "runtimeMinutes", "genres"]),
            read_dump(spark, source_dir, "title_ratings", ["tconst", "averageRating", "numVotes"]))


def build_title_merge(spark: SparkSession, source_dir: str, only: DataFrame | None = None) -> DataFrame:
    """The merged titles as a lazy plan over the four dumps; with ``only``, those whose ``tconst`` it holds."""
    basics, ratings = _rated_dumps(spark, source_dir)
    return merge_titles(
        basics, ratings if only is None else ratings.join(only, "tconst", "left_semi"),
        read_dump(spark, source_dir, "name_basics", ["nconst", "primaryName"]),
        read_dump(spark, source_dir, "title_principals", ["tconst", "ordering", "nconst"]))


def title_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the four title dumps and store the result as the current merged stage."""
    path = new_version(stage_path(spark, source_dir, "title_merged"))
    write_parquet(build_title_merge(spark, source_dir), path)
    return read_parquet(spark, path)


def refresh_titles(spark: SparkSession, merged: DataFrame, stage: str) -> DataFrame:
    """Store newly ``merged`` titles as the current copy of ``stage`` and list the titles that differ from the last copy.

    Without an earlier copy every title is new.  The result stays readable after later refreshes.
    """
    before, path = newest_version(spark, stage), new_version(stage)
    write_parquet(merged, path)
    after = read_parquet(spark, path)
    return table_changes(read_parquet(spark, before) if before else after.limit(0), after, "tconst")


def cast_pieces(df: DataFrame, key: str = "tconst", col: str = "actor_names") -> DataFrame:
    """One ``(key, member)`` row per non-empty piece of the cast list."""
    return split_explode(df, [key], col, CAST_SEP, out="member")


# ---------------------------------------------------------------- cast experience

def cast_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """How experienced each merged title's cast is, by name frequency.

    A name's frequency is its number of cast-list pieces over all merged
    titles (names compare exactly, so namesakes merge).  Per title: members
    above frequency 10, a 1-5 score of the mean frequency, and whether the
    title has a cast at all.
    """
    merged = title_merge(spark, source_dir).select("tconst", "actor_names")
    scored = member_experience(merged, "tconst", cast_pieces(merged))
    return scored.select(
        "tconst", "experienced_actor_count", "experienced_actors_likert",
        (F.col("actor_names").isNotNull() & (F.col("actor_names") != "")).alias("has_cast"))


def person_credit_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per display name: cast-list appearances and distinct titles."""
    pieces = cast_pieces(title_merge(spark, source_dir).select("tconst", "actor_names"))
    return pieces.groupBy(F.col("member").alias("name")).agg(
        F.count(F.lit(1)).alias("appearances"),
        F.countDistinct("tconst").alias("titles"))


def cast_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier titles of each rated title's cast, and how those were rated.

    Only titles of earlier years count, so the result can serve as a feature of
    a title at its release.  A person's titles are first summed per year; the
    running totals then span years, not titles, however busy the person is.
    A title row that is delivered twice counts as one earlier title.
    """
    years = read_dump(spark, source_dir, "title_basics", ["tconst", "startYear"]) \
        .select("tconst", all_digits_int("startYear").alias("startYear")).where(F.col("startYear").isNotNull())
    titles = read_dump(spark, source_dir, "title_ratings", ["tconst", "averageRating"]).join(years, "tconst")
    people = read_dump(spark, source_dir, "name_basics", ["nconst"]).distinct()
    credits = read_dump(spark, source_dir, "title_principals", ["tconst", "nconst"]) \
        .join(titles.select("tconst"), "tconst", "left_semi").distinct()
    cast = skew_join(credits, people, "nconst", "inner").join(titles.distinct(), "tconst")
    before = Window.partitionBy("nconst").orderBy("startYear").rowsBetween(Window.unboundedPreceding, -1)
    history = cast.groupBy("nconst", "startYear").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("averageRating").cast("double")).alias("_r"))
    history = history.select("nconst", "startYear", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"),
                             F.sum("_r").over(before).alias("_rated"))
    members = cast.select("tconst", "startYear", "nconst").distinct().join(history, ["nconst", "startYear"])
    scored = members.groupBy("tconst", "startYear").agg(
        F.count(F.lit(1)).alias("_cast"), F.count_if(F.col("_prior") > VETERAN_TITLES).alias("_veterans"),
        F.count_if(F.col("_prior") == 0).alias("_newcomers"), F.avg("_prior").alias("mean_prior_titles"),
        F.try_divide(F.sum("_rated"), F.sum("_prior")).alias("prior_rating"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return titles.join(scored, ["tconst", "startYear"], "left").select(
        "tconst", "startYear", count("_cast").alias("cast_size"), count("_veterans").alias("veterans"),
        count("_newcomers").alias("newcomers"), "mean_prior_titles", "prior_rating")


def cast_partnerships(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who share at least two rated titles, with the mean rating of these and of the titles they made apart.

    Only people with two titles or more are paired, title by title.  The ratings of
    titles apart follow from each person's totals less what the pair shares.
    """
    titles = rated_titles(*_rated_dumps(spark, source_dir)) \
        .select("tconst", F.col("averageRating").cast("double").alias("rating")).distinct()
    people = read_dump(spark, source_dir, "name_basics", ["nconst", "primaryName"]) \
        .groupBy("nconst").agg(F.min("primaryName").alias("name"))
    credits = read_dump(spark, source_dir, "title_principals", ["tconst", "nconst"]) \
        .join(titles.select("tconst"), "tconst", "left_semi").distinct()
    path = new_version(stage_path(spark, source_dir, "rated_casts"))
    write_parquet(skew_join(credits, people.select("nconst"), "nconst", "left_semi").join(titles, "tconst"), path)
    cast = read_parquet(spark, path)
    totals = [F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"), F.sum("rating").alias("total")]
    busy = cast.groupBy("nconst").agg(*totals).where("titles > 1")
    together = skew_join(cast, busy.select("nconst"), "nconst", "left_semi") \
        .groupBy("tconst", "rating").agg(F.array_sort(F.collect_list("nconst")).alias("cast")) \
        .select("rating", "cast", F.posexplode("cast").alias("at", "nconst_a")) \
        .select("rating", "nconst_a", F.explode(F.slice("cast", F.col("at") + 2, F.size("cast"))).alias("nconst_b")) \
        .groupBy("nconst_a", "nconst_b").agg(*totals).where("titles > 1")
    known = busy.drop("titles").join(people, "nconst")
    for side in ("a", "b"):
        together = together.join(known.select(*[F.col(c).alias(f"{c}_{side}") for c in known.columns]), f"nconst_{side}")
    none = lambda c: F.coalesce(c, F.lit(0.0))
    apart = F.col("rated_a") + F.col("rated_b") - 2 * F.col("rated")
    return together.select(
        "nconst_a", "nconst_b", "name_a", "name_b", "titles", F.try_divide("total", "rated").alias("joint_rating"),
        F.try_divide(none("total_a") + none("total_b") - 2 * none("total"), apart).alias("apart_rating"))


def cast_experience_by_person_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast experience keyed on person ids, so namesakes stay apart.

    Credits are principal rows of merged titles, with or without a name
    row; a person's frequency is their number of such credits.
    """
    titles = rated_titles(*_rated_dumps(spark, source_dir)).select("tconst")
    credits = read_dump(spark, source_dir, "title_principals", ["tconst", "nconst"]) \
        .join(titles, "tconst", "left_semi").where(F.col("nconst").isNotNull())
    counts = credits.groupBy("tconst").agg(F.count(F.lit(1)).alias("credits"))
    scored = member_experience(titles, "tconst", credits.withColumnRenamed("nconst", "member"))
    return scored.join(counts, "tconst", "left").select(
        "tconst", F.coalesce(F.col("credits"), F.lit(0)).cast("bigint").alias("credits"),
        "experienced_actor_count", "experienced_actors_likert")


# ---------------------------------------------------------------- features

def add_title_features(merged: DataFrame) -> DataFrame:
    """Rating bin, genre flags and cast experience on titles with a runtime.

    The genre vocabulary is fitted on all merged rows; titles without a
    rating bin or runtime are then dropped, and experience is scored over
    the kept titles only.
    """
    vocab = token_vocabulary(merged, "genres", GENRE_SEP)
    featured = merged.select(
        "tconst", "primaryTitle", "runtimeMinutes", "numVotes",
        clamped_floor("averageRating", 0, 9).alias("rating_bin"),
        "num_actors", "actor_names",
        multi_hot_map("genres", vocab, GENRE_SEP).alias("genre_flags"))
    kept = featured.where(F.col("rating_bin").isNotNull() & F.col("runtimeMinutes").isNotNull()) \
        .withColumn("actor_names", F.coalesce(F.col("actor_names"), F.lit("")))
    return member_experience(kept, "tconst", cast_pieces(kept)).select(*FEATURE_COLUMNS)


def title_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the augmented title stage from the stored merged stage."""
    merged = title_merge(spark, source_dir)
    path = new_version(stage_path(spark, source_dir, "title_features"))
    write_parquet(add_title_features(merged), path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- reports

def merged_titles_head(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` merged titles by key."""
    first = rated_titles(*_rated_dumps(spark, source_dir)).select("tconst").orderBy("tconst").limit(n)
    return build_title_merge(spark, source_dir, first).orderBy("tconst").limit(n)


def top_voted_titles(spark: SparkSession, source_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` merged titles with the most votes, ranked (ties by key)."""
    top = rated_titles(*_rated_dumps(spark, source_dir)).orderBy(F.desc("numVotes"), "tconst").limit(k)
    w = Window.orderBy(F.desc("numVotes"), "tconst")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "tconst", "primaryTitle", "numVotes", "averageRating")


def top_credited_people(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` display names with the most cast-list appearances."""
    top = person_credit_frequency(spark, source_dir).orderBy(F.desc("appearances"), "name").limit(k)
    w = Window.orderBy(F.desc("appearances"), "name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "appearances", "titles")


def rating_bin_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles per rating bin after feature building."""
    return title_features(spark, source_dir).groupBy("rating_bin") \
        .agg(F.count(F.lit(1)).alias("titles")).orderBy("rating_bin")


def genre_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre of the merged titles: titles, mean rating, votes and runtime."""
    merged = rated_titles(*_rated_dumps(spark, source_dir))
    per = merged.select("tconst", "averageRating", "numVotes", "runtimeMinutes",
                        F.explode(F.array_distinct(split_pieces("genres", GENRE_SEP))).alias("genre"))
    return per.groupBy("genre").agg(
        F.countDistinct("tconst").alias("titles"),
        F.avg(F.col("averageRating").cast("double")).alias("mean_rating"),
        F.avg(F.col("numVotes").cast("double")).alias("mean_votes"),
        F.avg("runtimeMinutes").alias("mean_runtime"))


def title_glimpse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the merged stage: types and first values per column."""
    return glimpse(title_merge(spark, source_dir), ["tconst"])


# ---------------------------------------------------------------- samples and splits

def title_sample_fraction(spark: SparkSession, source_dir: str, frac: float = 0.05) -> DataFrame:
    """A repeatable ``frac`` sample of the feature-built titles."""
    return sample_fraction(title_features(spark, source_dir), frac, ["tconst"])


def title_stratified_cap(spark: SparkSession, source_dir: str, cap: int = CLASS_CAP) -> DataFrame:
    """At most ``cap`` titles per rating bin; smaller bins kept whole."""
    return stratified_cap(title_features(spark, source_dir), "rating_bin", cap, ["tconst"])


def title_train_test_split(spark: SparkSession, source_dir: str, test_frac: float = 0.2) -> DataFrame:
    """Each feature-built title marked train or test (ceil(0.2 n) test rows)."""
    split = train_test_split(title_features(spark, source_dir).select("tconst", "rating_bin"),
                             test_frac, ["tconst"])
    return split.select("tconst", "rating_bin", "split")


def title_kfold(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Five near-equal folds over the training titles."""
    train = title_train_test_split(spark, source_dir).where(F.col("split") == "train").select("tconst")
    return kfold_assign(train, k, ["tconst"]).select("tconst", "fold")

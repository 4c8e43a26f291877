"""Reference SQL (DuckDB dialect) for the title jobs.

Each constant states what a title job returns, over the input tables
registered as views under their table names.  The test suite runs them with
DuckDB and compares the Spark results against them.
"""

# The merged titles: ratings joined to basics, with cast size and names.
TITLE_MERGE_SQL = r"""
WITH b AS (
  SELECT NULLIF(NULLIF(tconst, '\N'), '') AS tconst,
         NULLIF(NULLIF(primaryTitle, '\N'), '') AS primaryTitle,
         NULLIF(NULLIF(runtimeMinutes, '\N'), '') AS rt,
         NULLIF(NULLIF(genres, '\N'), '') AS genres
  FROM title_basics),
t AS (
  SELECT r.tconst, r.averageRating, r.numVotes, b.primaryTitle,
         CASE WHEN regexp_full_match(trim(b.rt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(b.rt) AS DOUBLE) END AS runtimeMinutes,
         b.genres
  FROM title_ratings r JOIN b ON r.tconst = b.tconst),
n AS (
  SELECT NULLIF(NULLIF(nconst, '\N'), '') AS nconst, NULLIF(NULLIF(primaryName, '\N'), '') AS primaryName
  FROM name_basics),
c AS (
  SELECT p.tconst, p.ordering, p.nconst, n.primaryName
  FROM title_principals p JOIN n ON p.nconst = n.nconst
  WHERE p.tconst IN (SELECT tconst FROM t)),
a AS (
  SELECT tconst, count(*) AS num_actors,
         coalesce(string_agg(primaryName, ', ' ORDER BY ordering, nconst), '') AS actor_names
  FROM c GROUP BY tconst)
SELECT t.tconst, t.averageRating, t.numVotes, t.primaryTitle, t.runtimeMinutes, t.genres,
       a.num_actors, a.actor_names
FROM t LEFT JOIN a ON t.tconst = a.tconst
"""

# Cast experience by display-name frequency over all merged titles.
CAST_EXPERIENCE_SQL = f"""
WITH m AS ({TITLE_MERGE_SQL}),
p AS (SELECT tconst, unnest(string_split(actor_names, ', ')) AS name FROM m),
q AS (SELECT * FROM p WHERE name <> ''),
f AS (SELECT name, count(*) AS freq FROM q GROUP BY name),
s AS (SELECT q.tconst, count(*) FILTER (WHERE f.freq > 10) AS cnt, avg(f.freq) AS mf
      FROM q JOIN f ON q.name = f.name GROUP BY q.tconst)
SELECT m.tconst,
       CAST(coalesce(s.cnt, 0) AS BIGINT) AS experienced_actor_count,
       CAST(CASE WHEN s.mf >= 30 THEN 5 WHEN s.mf >= 20 THEN 4 WHEN s.mf >= 10 THEN 3
                 WHEN s.mf >= 5 THEN 2 ELSE 1 END AS INTEGER) AS experienced_actors_likert,
       coalesce(m.actor_names <> '', false) AS has_cast
FROM m LEFT JOIN s ON m.tconst = s.tconst
"""

# Appearances and distinct titles of every display name in the cast lists.
PERSON_CREDIT_FREQUENCY_SQL = f"""
WITH m AS ({TITLE_MERGE_SQL}),
p AS (SELECT tconst, unnest(string_split(actor_names, ', ')) AS name FROM m)
SELECT name, count(*) AS appearances, count(DISTINCT tconst) AS titles
FROM p WHERE name <> '' GROUP BY name
"""

# The 20 most frequent display names.
TOP_CREDITED_PEOPLE_SQL = f"""
WITH f AS ({PERSON_CREDIT_FREQUENCY_SQL})
SELECT CAST(row_number() OVER (ORDER BY appearances DESC, name) AS INTEGER) AS rank,
       name, appearances, titles
FROM f ORDER BY appearances DESC, name LIMIT 20
"""

# Cast experience keyed on person ids.
CAST_EXPERIENCE_BY_PERSON_ID_SQL = f"""
WITH m AS ({TITLE_MERGE_SQL}),
c AS (SELECT p.tconst, p.nconst FROM title_principals p
      WHERE p.tconst IN (SELECT tconst FROM m) AND p.nconst IS NOT NULL AND p.nconst NOT IN ('\\N', '')),
f AS (SELECT nconst, count(*) AS freq FROM c GROUP BY nconst),
s AS (SELECT c.tconst, count(*) AS credits, count(*) FILTER (WHERE f.freq > 10) AS cnt, avg(f.freq) AS mf
      FROM c JOIN f ON c.nconst = f.nconst GROUP BY c.tconst)
SELECT m.tconst, CAST(coalesce(s.credits, 0) AS BIGINT) AS credits,
       CAST(coalesce(s.cnt, 0) AS BIGINT) AS experienced_actor_count,
       CAST(CASE WHEN s.mf >= 30 THEN 5 WHEN s.mf >= 20 THEN 4 WHEN s.mf >= 10 THEN 3
                 WHEN s.mf >= 5 THEN 2 ELSE 1 END AS INTEGER) AS experienced_actors_likert
FROM m LEFT JOIN s ON m.tconst = s.tconst
"""

# The five merged titles with the smallest keys.
MERGED_TITLES_HEAD_SQL = f"""
SELECT * FROM ({TITLE_MERGE_SQL}) ORDER BY tconst LIMIT 5
"""

# The 25 most-voted merged titles.
TOP_VOTED_TITLES_SQL = f"""
WITH m AS ({TITLE_MERGE_SQL})
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC, tconst) AS INTEGER) AS rank,
       tconst, primaryTitle, numVotes, averageRating
FROM m ORDER BY numVotes DESC, tconst LIMIT 25
"""

# Genre pieces of every basics row, with their place among kept pieces.
TITLE_GENRES_LONG_SQL = r"""
WITH g AS (
  SELECT tconst, NULLIF(NULLIF(genres, '\N'), '') AS genres FROM title_basics),
p AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre,
         generate_subscripts(string_split(genres, ','), 1) AS i
  FROM g WHERE genres IS NOT NULL)
SELECT tconst, CAST(row_number() OVER (PARTITION BY tconst ORDER BY i) - 1 AS INTEGER) AS pos, genre
FROM p WHERE genre <> ''
"""

# Per genre of the merged titles: counts and means.
GENRE_RATING_SUMMARY_SQL = f"""
WITH m AS ({TITLE_MERGE_SQL}),
p AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM m WHERE genres IS NOT NULL),
j AS (SELECT p.genre, m.* FROM p JOIN m ON p.tconst = m.tconst WHERE p.genre <> '')
SELECT genre, count(DISTINCT tconst) AS titles, avg(CAST(averageRating AS DOUBLE)) AS mean_rating,
       avg(CAST(numVotes AS DOUBLE)) AS mean_votes, avg(runtimeMinutes) AS mean_runtime
FROM j GROUP BY genre
"""

# Earlier titles of each rated title's cast, by pairing every title with its members' earlier ones.
CAST_TRACK_RECORD_SQL = r"""
WITH t AS (
  SELECT r.tconst, CAST(trim(b.startYear) AS INTEGER) AS startYear, CAST(r.averageRating AS DOUBLE) AS rating
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE regexp_full_match(trim(b.startYear), '[0-9]+')),
e AS (
  SELECT DISTINCT t.*, p.nconst FROM t JOIN title_principals p ON t.tconst = p.tconst
  WHERE p.nconst IN (SELECT nconst FROM name_basics) AND p.nconst NOT IN ('\N', '')),
m AS (
  SELECT a.tconst, a.startYear, a.nconst, count(b.tconst) AS prior, sum(b.rating) AS rated
  FROM (SELECT DISTINCT tconst, startYear, nconst FROM e) a
  LEFT JOIN e b ON a.nconst = b.nconst AND b.startYear < a.startYear GROUP BY ALL),
s AS (
  SELECT tconst, startYear, count(*) AS cast_size, count(*) FILTER (WHERE prior > 10) AS veterans,
         count(*) FILTER (WHERE prior = 0) AS newcomers, avg(prior) AS mean_prior_titles,
         sum(rated) / nullif(sum(prior), 0) AS prior_rating
  FROM m GROUP BY ALL)
SELECT t.tconst, t.startYear, coalesce(cast_size, 0) AS cast_size, coalesce(veterans, 0) AS veterans,
       coalesce(newcomers, 0) AS newcomers, mean_prior_titles, prior_rating
FROM t LEFT JOIN s ON t.tconst = s.tconst AND t.startYear = s.startYear
"""

# People who share two rated titles or more; titles apart are those with exactly one of the two in the cast.
CAST_PARTNERSHIPS_SQL = r"""
WITH t AS (
  SELECT DISTINCT r.tconst, CAST(r.averageRating AS DOUBLE) AS rating
  FROM title_ratings r WHERE r.tconst IN (SELECT tconst FROM title_basics) AND r.tconst NOT IN ('\N', '')),
n AS (
  SELECT nconst, min(NULLIF(NULLIF(primaryName, '\N'), '')) AS name
  FROM name_basics WHERE nconst NOT IN ('\N', '') GROUP BY nconst),
c AS (
  SELECT DISTINCT t.tconst, t.rating, p.nconst
  FROM title_principals p JOIN t ON p.tconst = t.tconst JOIN n ON p.nconst = n.nconst),
j AS (
  SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS titles, avg(a.rating) AS joint_rating
  FROM c a JOIN c b ON a.tconst = b.tconst AND a.rating IS NOT DISTINCT FROM b.rating AND a.nconst < b.nconst
  GROUP BY ALL HAVING count(*) > 1),
e AS (
  SELECT nconst_a, nconst_b, tconst, rating FROM j JOIN c ON c.nconst = j.nconst_a
  UNION ALL
  SELECT nconst_a, nconst_b, tconst, rating FROM j JOIN c ON c.nconst = j.nconst_b),
o AS (SELECT nconst_a, nconst_b, tconst, rating FROM e GROUP BY ALL HAVING count(*) = 1),
x AS (SELECT nconst_a, nconst_b, avg(rating) AS apart_rating FROM o GROUP BY ALL)
SELECT j.nconst_a, j.nconst_b, a.name AS name_a, b.name AS name_b, j.titles, j.joint_rating, x.apart_rating
FROM j JOIN n a ON a.nconst = j.nconst_a JOIN n b ON b.nconst = j.nconst_b
LEFT JOIN x ON x.nconst_a = j.nconst_a AND x.nconst_b = j.nconst_b
"""

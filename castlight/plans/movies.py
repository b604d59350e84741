"""Jobs over film ratings and the film catalog.

Each job takes the session and the folder holding the ``ratings`` and
``movies`` tables and returns one DataFrame. Jobs that persist a table write it
under the session's shared folder (see ``castlight.session.output_dir``) unless
a folder is passed.

``*_SQL`` constants state the same results in plain SQL over tables of the same
names; the test suite checks the jobs against them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.functions.format import popular_line
from castlight.functions.time import utc_wall_clock
from castlight.operators import ratings as R
from castlight.operators.relational import count_by, join_dimension, top_k, value_histogram
from castlight.session import output_dir
from castlight.sources import tables
from castlight.sources.keyed import apply_changes, current_rows
from castlight.sources.store import write_attempt


def _key(tables_dir: str) -> str:
    return os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir


# SQL text of the title clean-up: delete double quotes, trim outer white space.
_CLEAN_TITLE_SQL = "regexp_replace(replace(title, '\"', ''), '^\\s+|\\s+$', '', 'g')"

_TITLES_SQL = f"SELECT movie_id, min({_CLEAN_TITLE_SQL}) AS title FROM movies GROUP BY movie_id"

_VALID_SQL = ("rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) "
              "AND rated_at IS NOT NULL")

_LATEST_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM ratings WHERE {_VALID_SQL}) WHERE rn = 1"""


# --- histograms and counts -------------------------------------------------

RATINGS_HISTOGRAM_SQL = "SELECT rating AS value, count(*) AS n FROM ratings GROUP BY rating"


def ratings_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value as given (null is its own value)."""
    return value_histogram(tables.ratings(spark, tables_dir), "rating")


RATING_COUNTS_PER_MOVIE_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"


def rating_counts_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per film id, catalogued or not."""
    return count_by(tables.ratings(spark, tables_dir).select("movie_id"), "movie_id")


UNMATCHED_RATING_MOVIES_SQL = """
SELECT movie_id, count(*) AS n FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id"""


def unmatched_rating_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated film ids without a catalog row, with their rating rows."""
    counts = rating_counts_per_movie(spark, tables_dir)
    known = tables.movies(spark, tables_dir).select("movie_id")
    return counts.join(known, "movie_id", "left_anti")


# --- titles and the catalog --------------------------------------------------

MOVIE_TITLE_LOOKUP_SQL = f"""
SELECT r.movie_id, t.title
FROM (SELECT DISTINCT movie_id FROM ratings) r LEFT JOIN ({_TITLES_SQL}) t USING (movie_id)"""


def movie_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title per rated film: the smallest cleaned title, null if none."""
    rated = tables.ratings(spark, tables_dir).select("movie_id").distinct()
    return rated.join(R.catalog_titles(tables.movies(spark, tables_dir)), "movie_id", "left")


MOVIE_CATALOG_CONFLICTS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT (title, genres)) AS n_variants
FROM movies GROUP BY movie_id HAVING count(*) >= 2"""


def movie_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids with repeated catalog rows and how many distinct variants they carry."""
    return R.catalog_conflicts(tables.movies(spark, tables_dir))


LOAD_MOVIES_SQL = f"""
SELECT movie_id, title,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genres
FROM (
  SELECT movie_id, {_CLEAN_TITLE_SQL} AS title, genres,
         row_number() OVER (PARTITION BY movie_id
                            ORDER BY {_CLEAN_TITLE_SQL} IS NULL, {_CLEAN_TITLE_SQL}, genres) AS rn
  FROM movies) WHERE rn = 1"""


def load_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the catalog into one row per film and store it with a conflict report.

    Writes ``catalog`` (movie_id, title, genres) and ``conflicts`` (ids with
    several rows) under ``out_dir``; returns the stored catalog.
    """
    out_dir = out_dir or output_dir(spark, "load_movies", _key(tables_dir))
    movies = tables.movies(spark, tables_dir)
    write_attempt(f"{out_dir}/conflicts", R.catalog_conflicts(movies))
    return write_attempt(f"{out_dir}/catalog", R.clean_catalog(movies))


# --- ranked lists ------------------------------------------------------------

POPULAR_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.movie_id) AS INTEGER) AS rank,
       c.movie_id, t.title, c.n
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id) c
JOIN ({_TITLES_SQL}) t USING (movie_id)
QUALIFY rank <= 10"""


def popular_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogued films with the most rating rows, with titles.

    Counting is a partial aggregate, so film 1's tenth of all rows is summed
    inside each task before the shuffle. The catalog join comes before the
    limit, so an uncatalogued film never takes a place.
    """
    counts = rating_counts_per_movie(spark, tables_dir)
    titled = join_dimension(counts, R.catalog_titles(tables.movies(spark, tables_dir)), "movie_id")
    ranked = top_k(titled, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "title", "n")


POPULAR_MOVIES_REPORT_SQL = f"""
SELECT 0 AS rank, '   id | movie' AS line
UNION ALL
SELECT rank, lpad(CAST(movie_id AS VARCHAR), CAST(greatest(5, length(CAST(movie_id AS VARCHAR))) AS INTEGER), ' ')
             || ' | ' || coalesce(title, 'null')
FROM ({POPULAR_MOVIES_SQL})"""


def popular_movies_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Printable lines of the most-rated films, under a header line ranked 0."""
    rows = popular_movies(spark, tables_dir, k)
    header = spark.range(1).select(F.lit(0).alias("rank"), F.lit("   id | movie").alias("line"))
    return header.unionByName(rows.select("rank", popular_line("movie_id", "title").alias("line")))


# --- current ratings ---------------------------------------------------------

LOAD_RATINGS_SQL = f"SELECT DISTINCT * FROM ratings WHERE {_VALID_SQL}"


def load_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings, keep exact repeats once, and store clean and rejected rows.

    One scan and one shuffle: rows are grouped on all five columns (copies
    collapse map-side), tagged with a reject reason, and written once,
    partitioned by outcome. ``outcome=clean`` and ``outcome=rejected`` are
    then separate folders of the same committed write. Rejected rows carry
    ``reason`` and their number of ``copies``.
    """
    return _split_ratings(spark, tables_dir, out_dir).where("outcome = 'clean'").select(
        *R.RATING_COLUMNS)


def _split_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or output_dir(spark, "load_ratings", _key(tables_dir))
    rows = R.classify_ratings(tables.ratings(spark, tables_dir))
    return write_attempt(out_dir, rows.withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("rejected")), ["outcome"])


def load_ratings_rejected(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The rejected side of ``load_ratings``: rows with their reason and copies."""
    return _split_ratings(spark, tables_dir, out_dir).where("outcome = 'rejected'")


MERGE_LATEST_RATINGS_SQL = _LATEST_SQL


def merge_latest(spark: SparkSession, target_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the keyed current-ratings table stored at ``target_dir``.

    The table holds the latest row per (user, film). Because "latest" is a max,
    applying a batch twice, or batches in any order, gives the same table.
    """
    apply_changes(spark, target_dir, R.latest_per_key(batch), R.latest_per_key)
    return current_rows(spark, target_dir, R.latest_per_key)


def merge_latest_ratings(spark: SparkSession, tables_dir: str,
                         target_dir: str | None = None) -> DataFrame:
    """Each user's latest valid rating per film, merged into a keyed table."""
    target_dir = target_dir or output_dir(spark, "merge_latest_ratings", _key(tables_dir))
    return merge_latest(spark, target_dir, tables.ratings(spark, tables_dir))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid rating per (user, film), as a plan (nothing stored)."""
    return R.latest_per_key(tables.ratings(spark, tables_dir))


MOVIE_RATING_STATS_SQL = f"""
SELECT s.movie_id, t.title, s.n, s.mean, s.min_rating, s.max_rating
FROM (SELECT movie_id, count(*) AS n, avg(rating) AS mean, min(rating) AS min_rating,
             max(rating) AS max_rating
      FROM ({_LATEST_SQL}) GROUP BY movie_id) s
LEFT JOIN ({_TITLES_SQL}) t USING (movie_id)"""


def _rating_stats(latest: DataFrame, movies: DataFrame) -> DataFrame:
    stats = latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    return stats.join(R.catalog_titles(movies), "movie_id", "left").select(
        "movie_id", "title", "n", "mean", "min_rating", "max_rating")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, mean and range of current ratings per film, with title."""
    return _rating_stats(current_ratings(spark, tables_dir), tables.movies(spark, tables_dir))


TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean DESC, n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n, mean
FROM ({MOVIE_RATING_STATS_SQL})
WHERE movie_id IN (SELECT movie_id FROM movies) AND n >= 100
QUALIFY rank <= 10"""


def top_rated_movies(spark: SparkSession, tables_dir: str, min_count: int = 100,
                     k: int = 10) -> DataFrame:
    """The ``k`` catalogued films with the best mean current rating among those
    with at least ``min_count`` raters."""
    movies = tables.movies(spark, tables_dir)
    stats = _rating_stats(current_ratings(spark, tables_dir), movies)
    catalogued = stats.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    eligible = catalogued.where(F.col("n") >= min_count)
    ranked = top_k(eligible, [F.col("mean").desc(), F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "title", "n", "mean")


GENRE_RATING_COUNTS_SQL = f"""
SELECT genre, count(*) AS n, avg(rating) AS mean
FROM ({_LATEST_SQL}) l
JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM ({LOAD_MOVIES_SQL})) g USING (movie_id)
GROUP BY genre"""


def genre_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings and their mean per genre; a film counts once per genre."""
    genres = (R.clean_catalog(tables.movies(spark, tables_dir))
              .select("movie_id", F.explode(F.array_distinct("genres")).alias("genre")))
    # Summed per film first, so a film with a tenth of all ratings joins as one row.
    films = current_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    return (films.join(genres, "movie_id", "inner")
                 .groupBy("genre").agg(F.sum("n").alias("n"), (F.sum("stars") / F.sum("n")).alias("mean")))


USER_ACTIVITY_PROFILE_SQL = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT * FROM ratings WHERE {_VALID_SQL}) GROUP BY user_id"""


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user volume, distinct films, mean rating and active period over valid rows."""
    rows = R.distinct_rows(R.valid_ratings(tables.ratings(spark, tables_dir)))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean"), F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


RATING_DISTRIBUTION_BY_MOVIE_SQL = f"""
SELECT movie_id, rating, count(*) AS n FROM ({_LATEST_SQL}) GROUP BY movie_id, rating"""


def rating_distribution_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users giving each current rating value, per film."""
    return count_by(current_ratings(spark, tables_dir), "movie_id", "rating")


# --- data quality reports ---------------------------------------------------

DUPLICATE_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2"""


def duplicate_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows delivered two or more times, with their number of copies."""
    rows = R.classify_ratings(tables.ratings(spark, tables_dir))
    return rows.where(F.col("copies") >= 2).select(*R.RATING_COLUMNS, "copies")


RATINGS_FEED_QUALITY_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM ratings GROUP BY ALL)
SELECT CAST(ingested_at AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS out_of_range,
       count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
       count(*) FILTER (WHERE ingested_at - rated_at > INTERVAL 1 DAY) AS late,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS uncatalogued,
       count(*) FILTER (WHERE {_VALID_SQL}) AS loaded
FROM d GROUP BY day"""


def ratings_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ratings feed delivered on each UTC day, and how much of it was faulty."""
    def number(test: Column, name: str) -> Column:
        return F.count(F.when(test, 1)).alias(name)

    rows = R.classify_ratings(tables.ratings(spark, tables_dir))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    # Counted per day and film before the catalog is looked up, so busy films join as few rows.
    films = rows.groupBy(
        F.to_date(utc_wall_clock(spark, F.col("ingested_at"))).alias("day"), "movie_id").agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("repeats"),
        number(F.col("rating").isNull(), "null_rating"),
        number(~R.is_valid_rating(), "out_of_range"),
        number(F.col("rated_at").isNull(), "null_rated_at"),
        number(delay_us > F.lit(86_400_000_000), "late"),
        F.count(F.lit(1)).alias("distinct"), number(F.col("reason").isNull(), "loaded"))
    known = tables.movies(spark, tables_dir).select("movie_id", F.lit(True).alias("known")).distinct()
    return films.join(known, "movie_id", "left").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "repeats", "null_rating", "out_of_range",
                                      "null_rated_at", "late")],
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("distinct"))).alias("uncatalogued"),
        F.sum("loaded").alias("loaded"))


LATE_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, rated_at, ingested_at,
       CAST((epoch_us(ingested_at) - epoch_us(rated_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM (SELECT DISTINCT * FROM ratings WHERE rated_at IS NOT NULL)
WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000"""


def late_ratings_report(spark: SparkSession, tables_dir: str,
                        threshold_seconds: int = 86400) -> DataFrame:
    """Distinct rows that arrived more than ``threshold_seconds`` after they were made."""
    rows = R.distinct_rows(tables.ratings(spark, tables_dir).where(F.col("rated_at").isNotNull()))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return (rows.where(delay_us > F.lit(threshold_seconds * 1_000_000))
                .select("user_id", "movie_id", "rated_at", "ingested_at",
                        F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
                        .alias("lateness_seconds")))

"""Operators over raw ratings and the film catalog.

Raw ratings arrive redelivered, re-rated, late and sometimes broken. These
operators classify rows, drop exact copies, keep each user's latest rating per
film, and resolve one title and genre list per film id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlight.functions.text import clean_title

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]

# The ten legal rating values: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

NO_GENRES = "(no genres listed)"


def is_valid_rating(rating: Column | None = None) -> Column:
    return (F.col("rating") if rating is None else rating).isin(HALF_STARS)


def is_valid_row() -> Column:
    """A rating row is usable when its value is a half star and it has a time."""
    return is_valid_rating() & F.col("rated_at").isNotNull()


def reject_reason() -> Column:
    """Why a row is unusable, or null when it is valid. The first failing check wins."""
    return (F.when(F.col("rating").isNull(), F.lit("null rating"))
             .when(~is_valid_rating(), F.lit("rating out of range"))
             .when(F.col("rated_at").isNull(), F.lit("null rated_at")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_row())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once; nulls compare equal, as in SQL DISTINCT."""
    return df.distinct()


def classify_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct raw row once, with ``reason`` (null when valid) and ``copies``.

    One shuffle does both jobs: exact copies collapse in the partial
    aggregate of every task, and the reason column lets a single write split
    the rows into a clean and a rejected output.
    """
    return (ratings.groupBy(*RATING_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("copies"))
                   .withColumn("reason", reject_reason()))


def latest_per_key(ratings: DataFrame) -> DataFrame:
    """One row per (user, film): latest ``rated_at``, then later ``ingested_at``,
    then higher rating.

    ``max`` of a struct is an associative aggregate, so the result does not
    depend on arrival order or on how the input is split into batches, and it
    is computed with partial aggregation (no per-key sort or window).
    """
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_best")
    return (valid_ratings(ratings)
            .groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", "_best.rating", "_best.rated_at", "_best.ingested_at"))


def catalog_titles(movies: DataFrame) -> DataFrame:
    """``movie_id, title``: the smallest cleaned title per id, null if all are null."""
    return movies.groupBy("movie_id").agg(F.min(clean_title(F.col("title"))).alias("title"))


def split_genres(genres: Column) -> Column:
    """The pipe-separated genre names in written order; none for the no-genre marker."""
    return F.when(genres == F.lit(NO_GENRES), F.array().cast("array<string>")).otherwise(
        F.split(genres, r"\|"))


def clean_catalog(movies: DataFrame) -> DataFrame:
    """One row per film: the chosen title and the genres of a row carrying it.

    The chosen row is the least of (title is null, cleaned title, genres), so
    non-null titles win, then the smallest title, then the smallest genres.
    """
    choice = F.min(F.struct(
        clean_title(F.col("title")).isNull().alias("no_title"),
        clean_title(F.col("title")).alias("title"),
        F.col("genres").alias("genres"),
    )).alias("_pick")
    return (movies.groupBy("movie_id").agg(choice)
                  .select("movie_id", F.col("_pick.title").alias("title"),
                          split_genres(F.col("_pick.genres")).alias("genres")))


def catalog_conflicts(movies: DataFrame) -> DataFrame:
    """Ids with two or more catalog rows, and how many distinct (title, genres) they hold."""
    return (movies.groupBy("movie_id")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct(F.struct("title", "genres")).alias("n_variants"))
                  .where(F.col("n_rows") >= 2))

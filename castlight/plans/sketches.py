"""Approximate summaries of the ratings table, each one pass with bounded state.

HyperLogLog sketches and the Greenwald-Khanna quantile summary behind
``percentile_approx`` are mergeable aggregates: every task
builds a fixed-size summary, and only summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.operators import ratings as R
from castlight.sources import tables

# Register count (log2) of the distinct-count sketch.
DISTINCT_LG_K = 14
# Quantile summaries keep rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Films that the frequent-items sketch keeps counters for.
TRACKED_FILMS = 10_000
LATENESS_QUANTILES =[0.5, 0.9, 0.99, 0.999]


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str,
                                     lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct raters per film (all rows, any validity).

    The DataSketches HLL keeps a list of hashed coupons while a film has few
    raters (practically exact) and 2^lg_k registers once it has many
    (relative standard error about 0.8 % at lg_k = 14).
    """
    r = tables.ratings(spark, tables_dir)
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return r.groupBy("movie_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("raters"))


def approx_median_rating_per_movie(spark: SparkSession, tables_dir: str,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact valid-row count and an approximate median rating per film."""
    r = tables.ratings(spark, tables_dir).where(R.is_valid_rating())
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median"))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str,
                               share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all rating rows, with their estimated row counts.

    One scan fills a frequent-items sketch of fixed size in every task, whatever the number
    of films. Counts are off by less than a thousandth of all rows. Films just below the
    share may appear, but none with less than half of it.
    """
    found = tables.ratings(spark, tables_dir).agg(
        F.expr(f"approx_top_k(movie_id, {int(2 / share)}, {TRACKED_FILMS})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).where(
        F.col("count") >= F.lit(0.75 * share) * F.col("n")).select(
            F.col("item").alias("movie_id"), F.col("count").alias("est_rows"))


def approx_rating_lateness_quantiles(spark: SparkSession, tables_dir: str,
                                     quantiles=None,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of arrival delay (seconds) for rows with a rating time."""
    qs = list(quantiles or LATENESS_QUANTILES)
    r = tables.ratings(spark, tables_dir).where(F.col("rated_at").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros("rated_at")).cast("double") / F.lit(1e6)
    values = r.agg(F.percentile_approx(delay, qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "delay_seconds")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "delay_seconds")

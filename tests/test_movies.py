import pytest
from pyspark.sql import functions as F

from castlight.plans import movies as M
from tests.oracle import assert_same, duck

CASES = [
    (M.ratings_histogram, M.RATINGS_HISTOGRAM_SQL),
    (M.rating_counts_per_movie, M.RATING_COUNTS_PER_MOVIE_SQL),
    (M.unmatched_rating_movies, M.UNMATCHED_RATING_MOVIES_SQL),
    (M.movie_title_lookup, M.MOVIE_TITLE_LOOKUP_SQL),
    (M.movie_catalog_conflicts, M.MOVIE_CATALOG_CONFLICTS_SQL),
    (M.popular_movies, M.POPULAR_MOVIES_SQL),
    (M.popular_movies_report, M.POPULAR_MOVIES_REPORT_SQL),
    (M.movie_rating_stats, M.MOVIE_RATING_STATS_SQL),
    (M.top_rated_movies, M.TOP_RATED_MOVIES_SQL),
    (M.genre_rating_counts, M.GENRE_RATING_COUNTS_SQL),
    (M.user_activity_profile, M.USER_ACTIVITY_PROFILE_SQL),
    (M.rating_distribution_by_movie, M.RATING_DISTRIBUTION_BY_MOVIE_SQL),
    (M.duplicate_ratings_report, M.DUPLICATE_RATINGS_REPORT_SQL),
    (M.late_ratings_report, M.LATE_RATINGS_REPORT_SQL),
    (M.ratings_feed_quality, M.RATINGS_FEED_QUALITY_SQL),
    (M.current_ratings, M.MERGE_LATEST_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_jobs(spark, request, scratch, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    assert_same(M.load_ratings(spark, tables_dir, f"{scratch}/ratings"), con, M.LOAD_RATINGS_SQL)
    # A rerun reuses the committed write and returns the same rows.
    assert_same(M.load_ratings(spark, tables_dir, f"{scratch}/ratings"), con, M.LOAD_RATINGS_SQL)
    rejected = M.load_ratings_rejected(spark, tables_dir, f"{scratch}/ratings")
    total = rejected.agg(F.sum("copies")).first()[0] or 0
    bad = con.sql("SELECT count(*) FROM ratings WHERE NOT (rating IN (0.5,1.0,1.5,2.0,2.5,3.0,"
                  "3.5,4.0,4.5,5.0) AND rated_at IS NOT NULL) OR rating IS NULL").fetchall()[0][0]
    assert total == bad
    assert_same(M.load_movies(spark, tables_dir, f"{scratch}/movies"), con, M.LOAD_MOVIES_SQL)
    assert_same(M.merge_latest_ratings(spark, tables_dir, f"{scratch}/latest"), con,
                M.MERGE_LATEST_RATINGS_SQL)


def test_merge_in_batches_any_order(spark, sf001, scratch):
    from castlight.sources import tables
    rows = tables.ratings(spark, sf001)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    target = f"{scratch}/merge"
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        M.merge_latest(spark, target, part)
    result = M.merge_latest(spark, target, parts[1])
    assert_same(result, duck(sf001), M.MERGE_LATEST_RATINGS_SQL)

"""Jobs that bring text exports into the service's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlight.sources import text

# Columns of a ratings export, as its header names them; times are seconds since 1970 in UTC.
RATINGS_EXPORT = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])


def ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from ratings exports joined end to end."""
    return text.scan_joined_csv(spark, path, RATINGS_EXPORT).select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
        F.timestamp_seconds("timestamp").alias("rated_at"))


def discovered_types(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``file, position, name, type, filled``: the columns of each named CSV file."""
    return reduce(DataFrame.unionByName, (
        text.column_types(text.scan_header_csv(spark, path))
        .select(F.lit(name).alias("file"), "position", "name", "type", "filled")
        for name, path in paths.items()))

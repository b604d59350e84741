"""Declared schemas of the service's raw tables and a reader that applies them.

Every table is read with its schema declared up front, never inferred, so a
file with a drifted type fails at read time instead of producing a silently
different column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("bought_at", T.TimestampType()),
])

GRAPH_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

NAME_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("shape", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "people": PEOPLE,
    "purchases": PURCHASES,
    "graph_lines": GRAPH_LINES,
    "name_lines": NAME_LINES,
    "zones": ZONES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def graph_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines")


def name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_lines")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")

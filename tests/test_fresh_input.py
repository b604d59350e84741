"""Jobs see rows that arrive after an earlier run, and lose none that arrive late."""

import datetime as dt
import random

import pytest
from castlight.plans import movies, people
from castlight.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 1, 12)


def add(spark, folder, table, *rows):
    spark.createDataFrame(list(rows), SCHEMAS[table]).write.mode("append").parquet(
        f"{folder}/{table}.parquet")


def test_merge_updates_and_inserts(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    add(spark, tables, "ratings", (1, 1, 2.0, DAY, DAY))
    movies.merge_latest_ratings(spark, tables, out)
    later = DAY + dt.timedelta(days=1)
    add(spark, tables, "ratings", (1, 1, 4.0, later, later), (2, 1, 3.0, later, later))
    rows = movies.merge_latest_ratings(spark, tables, out).collect()
    assert sorted((r["user_id"], r["rating"]) for r in rows) == [(1, 4.0), (2, 3.0)]


def test_only_invalid_ratings(spark, scratch):
    add(spark, scratch, "ratings", (1, 1, 9.0, DAY, DAY))
    assert movies.load_ratings(spark, scratch, f"{scratch}/out").count() == 0
    assert movies.load_ratings_rejected(spark, scratch, f"{scratch}/out").count() == 1


def test_repeated_person_added_later_fails(spark, scratch):
    add(spark, scratch, "people", (1, "Ada", 30, 2))
    people.load_people(spark, scratch, f"{scratch}/out")
    add(spark, scratch, "people", (1, "Bea", 31, 2))
    with pytest.raises(people.IdentifierError):
        people.load_people(spark, scratch, f"{scratch}/out")

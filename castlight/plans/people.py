"""Jobs over the people table: listings, filters, head counts and a SQL view."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.operators.relational import (count_by, filter_below, select_columns,
                                            shift_column, sql_query)
from castlight.session import output_dir
from castlight.sources import tables
from castlight.sources.store import write_attempt

PEOPLE_COLUMNS = ["person_id", "name", "age", "num_friends"]


def _key(tables_dir: str) -> str:
    return os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir


PEOPLE_NAMES_SQL = "SELECT name FROM people"


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's name, repeats kept."""
    return select_columns(tables.people(spark, tables_dir), "name")


PEOPLE_UNDER_21_SQL = "SELECT * FROM people WHERE age < 21"


def people_under_21(spark: SparkSession, tables_dir: str, bound: int = 21) -> DataFrame:
    """People strictly younger than ``bound``; unknown ages drop out."""
    return filter_below(tables.people(spark, tables_dir), "age", bound)


PEOPLE_AGE_PLUS_TEN_SQL = "SELECT person_id, name, age + 10 AS age_plus_ten FROM people"


def people_age_plus_ten(spark: SparkSession, tables_dir: str, by: int = 10) -> DataFrame:
    """Each person's name with the age shifted by ``by`` years."""
    return shift_column(tables.people(spark, tables_dir), "age", by, "age_plus_ten",
                        keep=("person_id", "name"))


PEOPLE_PROFILE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"


def people_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Head count per age; also writes the name list, the under-21s and ages plus ten.

    The three side tables are written under ``out_dir`` as ``names``,
    ``under_21`` and ``age_plus_ten``.
    """
    out_dir = out_dir or output_dir(spark, "people_profile", _key(tables_dir))
    write_attempt(f"{out_dir}/names", people_names(spark, tables_dir))
    write_attempt(f"{out_dir}/under_21", people_under_21(spark, tables_dir))
    write_attempt(f"{out_dir}/age_plus_ten", people_age_plus_ten(spark, tables_dir))
    return count_by(tables.people(spark, tables_dir), "age")


TEENAGERS_SQL = "SELECT * FROM people WHERE age BETWEEN 13 AND 19"


def teenagers(spark: SparkSession, tables_dir: str, low: int = 13, high: int = 19) -> DataFrame:
    """People aged ``low`` to ``high`` inclusive, answered in SQL over a view."""
    return sql_query(
        spark,
        f"SELECT person_id, name, age, num_friends FROM people "
        f"WHERE age BETWEEN {int(low)} AND {int(high)}",
        people=tables.people(spark, tables_dir),
    )


FRIENDS_BY_AGE_SQL = """
SELECT age, count(*) AS people, avg(num_friends) AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age"""


def friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and their mean number of friends for each known age."""
    return (tables.people(spark, tables_dir).where(F.col("age").isNotNull())
            .groupBy("age").agg(F.count(F.lit(1)).alias("people"),
                                F.avg("num_friends").alias("avg_friends")))


class IdentifierError(ValueError):
    """A table's identifier column holds a null or a repeated value."""


LOAD_PEOPLE_SQL = "SELECT * FROM people"


def check_identifier(df: DataFrame, key: str) -> None:
    """Raise ``IdentifierError`` if ``key`` has a null or a repeated value.

    One aggregate pass: the number of rows, non-null keys and distinct keys.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("filled"),
                    F.count_distinct(key).alias("distinct")).first()
    if counts["filled"] != counts["rows"]:
        raise IdentifierError(f"{counts['rows'] - counts['filled']} rows have a null {key}")
    if counts["distinct"] != counts["filled"]:
        raise IdentifierError(f"{counts['filled'] - counts['distinct']} repeated values of {key}")


def load_people(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check ``person_id`` and store the people table with its declared types."""
    out_dir = out_dir or output_dir(spark, "load_people", _key(tables_dir))
    people = tables.people(spark, tables_dir)
    check_identifier(people, "person_id")
    return write_attempt(out_dir, people).select(*PEOPLE_COLUMNS)

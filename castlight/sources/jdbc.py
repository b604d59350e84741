"""Parallel reads from a relational database over JDBC.

The table is split into ranges of an integer key; each range is one
partition read by one task on its own connection. The ranges are half-open
and the first also takes null keys, so every row lands in exactly one slice
whatever the number of slices.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def options_from_env(prefix: str = "DB_") -> dict[str, str]:
    """Connection URL and credentials from ``<prefix>URL``, ``<prefix>USER``,
    ``<prefix>PASSWORD`` (and optionally ``<prefix>DRIVER``)."""
    url = os.environ.get(f"{prefix}URL")
    if not url:
        raise RuntimeError(f"{prefix}URL is not set")
    opts = {"url": url}
    for key, name in (("user", "USER"), ("password", "PASSWORD"), ("driver", "DRIVER")):
        value = os.environ.get(f"{prefix}{name}")
        if value:
            opts[key] = value
    return opts


def range_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that split [lower, upper] into ``slices`` key ranges.

    The first clause is open below (and takes nulls), the last open above, so
    keys outside the measured bounds are still read exactly once.
    """
    slices = max(1, min(int(slices), max(1, upper - lower + 1)))
    if slices == 1:
        return ["1 = 1"]
    step = (upper - lower + 1) / slices
    cuts = [lower + int(round(step * i)) for i in range(1, slices)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def key_bounds(spark: SparkSession, table: str, column: str, options: dict[str, str]):
    """Least and greatest key, computed by the database (one small query)."""
    row = (spark.read.format("jdbc").options(**options)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .load().first())
    return row[0], row[1]


def read_table_slices(spark: SparkSession, table: str, column: str, slices: int,
                      options: dict[str, str] | None = None,
                      fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``slices`` parallel key ranges of ``column``."""
    options = options or options_from_env()
    lo, hi = key_bounds(spark, table, column, options)
    if lo is None:
        preds = ["1 = 1"]
    else:
        preds = range_predicates(column, int(lo), int(hi), slices)
    props = {k: v for k, v in options.items() if k != "url"}
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(options["url"], table, predicates=preds, properties=props)

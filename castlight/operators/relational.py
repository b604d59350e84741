"""Relational operators: projections, filters, counts, exact sums and rankings.

Aggregations are plain ``groupBy`` so Spark plans them as partial (map-side)
plus final hash aggregates: a hot key is combined inside each task before
the shuffle, so one heavy key never ships all of its rows to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlight.functions.money import exact_total
from castlight.session import ensure_checkpoint_dir

# Bits of monotonically_increasing_id that hold the row index within a
# partition; the partition index sits above them.
_ROW_BITS = 33


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Project columns, keeping duplicate rows."""
    return df.select(*cols)


def filter_below(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows with ``col < bound``; nulls fail the test and drop out."""
    return df.where(F.col(col) < F.lit(bound))


def shift_column(df: DataFrame, col: str, by, alias: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` and ``col + by``; null stays null."""
    return df.select(*keep, (F.col(col) + F.lit(by)).cast(df.schema[col].dataType).alias(alias))


def sql_query(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view and run ``text`` over them."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(text)


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """``value, n``: rows per distinct value of ``col`` as given."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def exact_sum_by(df: DataFrame, key: str, amount: str, name: str = "total") -> DataFrame:
    """Exact decimal total of ``amount`` per ``key``."""
    return df.groupBy(key).agg(exact_total(F.col(amount)).alias(name))


def arg_max(df: DataFrame, value: str, key: str) -> DataFrame:
    """The one row of greatest ``value``; a tie goes to the greatest ``key``.

    ``max`` over a struct is an ordinary partial aggregate: each task keeps
    one candidate, so this never sorts or collects the input.
    """
    best = df.agg(F.max(F.struct(F.col(value), F.col(key))).alias("_best"))
    return best.select(F.col(f"_best.{key}").alias(key), F.col(f"_best.{value}").alias(value))


def arg_min_all(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the least value of the column."""
    return df.where(F.col(value) == df.agg(F.min(value)).scalar())


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """A full sort: range-partitioned, each range sorted in parallel."""
    return df.orderBy(*order)


def join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of facts to a dimension; facts without a dimension row drop out.

    No broadcast is forced: Spark (and AQE at run time) picks broadcast for a
    small dimension from its measured size and a shuffle join otherwise.
    """
    return facts.join(dim, key, "inner")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` and only those reach the final merge. The rank
    is numbered over those at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k."""
    w = Window.partitionBy(group).orderBy(*order)
    # The row_number filter is planned as a WindowGroupLimit, so each task
    # trims every group to k rows before the shuffle.
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                rank_type: str = "int") -> DataFrame:
    """Number every row 1..N by ``order`` without moving the rows to one task.

    A window with no partitioning would sort all rows in a single task. Here
    the rows are range-partitioned and sorted in parallel, the sorted result
    is checkpointed (so both passes see the same partitions), each partition
    is counted, and a partition's offset is the number of rows in the
    partitions before it. Offsets are one row per partition, a size bounded
    by the shuffle width, so they are broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    located = (sorted_rows
               .withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
               .withColumn("_idx", F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1)))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = located.join(F.broadcast(offsets), "_part", "inner")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast(rank_type)).drop(
        "_rid", "_part", "_idx", "_offset")


def smallest_per_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """One row per key with the least non-null value by code point (null if none).

    Spark compares strings by their UTF-8 bytes, which orders them as code
    points do.
    """
    return df.groupBy(key).agg(F.min(value).alias(alias or value))


def lookup_names(df: DataFrame, names: DataFrame, key: str, name: str,
                 names_key: str | None = None, alias: str | None = None) -> DataFrame:
    """Left-join one name per key onto ``df``: the smallest, or null if unknown."""
    names_key = names_key or key
    one = names.groupBy(F.col(names_key).alias(key)).agg(F.min(name).alias(alias or name))
    return df.join(one, key, "left")


def preview(df: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when one is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))

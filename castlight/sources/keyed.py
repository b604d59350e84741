"""Keyed tables that many small batches update.

A batch appends only the rows it changed. Readers merge what was appended since the last
compaction with the compacted rows, in one aggregate, and every ``COMPACT_AFTER`` batches the
merged rows are written anew. A batch so costs in proportion to its own size. Parts become
visible once committed; applying a batch twice gives the same table.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.sources.store import complete_attempts, new_attempt, prune_attempts

COMPACT_AFTER = 16
_WRITTEN = "_written"

#: Reduces rows to one for each key.
Merge = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str]) -> Merge:
    """Keep the row written last for each key; null keys are equal."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, _WRITTEN)]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(_WRITTEN)).alias("_row"))
                .select(*keys, "_row.*"))
    return merge


def _parts(spark: SparkSession, table_dir: str) -> tuple[list[str], list[str]]:
    """The compacted part, if any, and the changes that are not in it."""
    whole = complete_attempts(spark, f"{table_dir}/whole")[:1]
    since = os.path.basename(whole[0]) if whole else ""
    return whole, [path for path in complete_attempts(spark, f"{table_dir}/changes")
                   if os.path.basename(path) > since]


def current_rows(spark: SparkSession, table_dir: str, merge: Merge) -> DataFrame | None:
    """The table as it stands, or None before the first batch."""
    whole, changes = _parts(spark, table_dir)
    if not whole and not changes:
        return None
    rows = spark.read.parquet(*whole, *changes)
    return (merge(rows) if len(whole) + len(changes) > 1 else rows).drop(_WRITTEN)


def apply_changes(spark: SparkSession, table_dir: str, changes: DataFrame, merge: Merge) -> None:
    """Insert or replace the rows of ``changes``, which has one row for each of its keys."""
    def write(rows: DataFrame, kind: str) -> None:
        path = new_attempt(f"{table_dir}/{kind}")
        rows.withColumn(_WRITTEN, F.lit(time.time_ns())).write.parquet(path)

    write(changes, "changes")
    if len(_parts(spark, table_dir)[1]) >= COMPACT_AFTER:
        write(current_rows(spark, table_dir, merge), "whole")
        # Readers that began before the compaction still need what it merged.
        prune_attempts(spark, f"{table_dir}/whole")
        prune_attempts(spark, f"{table_dir}/changes", keep=COMPACT_AFTER)

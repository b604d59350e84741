"""Stored result tables that are built once and reused.

A stored table lives in a folder of attempts. Each build writes a fresh
attempt folder; Spark's commit protocol writes ``_SUCCESS`` into it only
after every task has committed. Readers take the newest attempt that has the
marker, so a run stopped half way leaves a folder nobody reads, and a rerun
neither duplicates rows nor needs to delete anything.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for what ``paths`` hold now, from the files' names, sizes and times.

    Results stored under it are found again only while their input is unchanged.
    """
    seen = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            file = files.next()
            seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed Spark write."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def folders(spark: SparkSession, base: str) -> list[str]:
    """Names of the folders in ``base``; none if it does not exist."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def _attempts(spark: SparkSession, base: str) -> Iterator[str]:
    """Committed attempts under ``base``, newest first."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return
    names = sorted((s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith("attempt-") and is_complete(spark, f"{base}/{name}"):
            yield f"{base.rstrip('/')}/{name}"


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest committed attempt under ``base``, or None."""
    return next(_attempts(spark, base), None)


def complete_attempts(spark: SparkSession, base: str) -> list[str]:
    """All committed attempts under ``base``, newest first."""
    return list(_attempts(spark, base))


# Attempt folders created by this process; only these may ever be pruned.
_MADE_HERE: set[str] = set()


def new_attempt(base: str) -> str:
    """A fresh attempt folder; names sort by creation time (nanoseconds, zero-padded)."""
    path = f"{base.rstrip('/')}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _MADE_HERE.add(path)
    return path


def prune_attempts(spark: SparkSession, base: str, keep: int = 2) -> None:
    """Delete superseded attempts under ``base`` that this process created.

    The newest ``keep`` attempts stay (a reader may still be reading the one
    before the current), and folders written by other runs are never touched.
    """
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return
    names = sorted((st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
                    and st.getPath().getName().startswith("attempt-")), reverse=True)
    for name in names[keep:]:
        path = f"{base.rstrip('/')}/{name}"
        if path in _MADE_HERE:
            old_fs, old_path = _fs(spark, path)
            old_fs.delete(old_path, True)
            _MADE_HERE.discard(path)


def materialize_once(spark: SparkSession, base: str, build: Callable[[], DataFrame],
                     partition_by: Sequence[str] = (), refresh: bool = False) -> str:
    """Path of a committed copy of ``build()``, writing it only when none exists.

    ``refresh=True`` writes a new attempt even when a committed one exists.
    """
    if not refresh:
        found = complete_attempt(spark, base)
        if found:
            return found
    target = new_attempt(base)
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_attempt(base: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new attempt under ``base`` and read it back.

    The schema is carried over, so a table without rows can be read too.
    """
    target = new_attempt(base)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def stored_table(spark: SparkSession, base: str, build: Callable[[], DataFrame],
                 refresh: bool = False) -> DataFrame:
    """Read back the stored table, building it first if needed."""
    return spark.read.parquet(materialize_once(spark, base, build, refresh=refresh))

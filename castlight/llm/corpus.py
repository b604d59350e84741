"""Reading text tables and handing their texts to Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.session import shared_dir
from castlight.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for this run, under storage that every executor reaches."""
    return f"{shared_dir(spark)}/castlight/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from committed files, so a lost executor costs them no
    recomputation, and row-order dependent columns keep their values.
    """
    path = fresh_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs run inside hand Python tasks at most ``rows`` rows at a time.

    Spark's usual 10,000 are tens of megabytes of whole texts, which both sides hold at once.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


#: Type of ``row_hash``; 128 bits keep any two rows of a very large table apart.
ROW_HASH = "struct<a: bigint, b: bigint>"


def row_hash(*values: Column) -> Column:
    """A name for a row with these values, the same whenever the row is read."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("b"), *parts).alias("b"))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once for each row, however often it is used."""
    return F.transform(F.array(value), body)[0]

"""Readers for delimited, quoted and line-oriented text files.

These read the service's raw exports: headerless comma-separated people and
orders, CSV files with a header line (possibly repeated inside the file),
CSV with quoted commas, and whitespace-separated adjacency and name lines.
All use Spark's file readers, so files are split and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlight.functions.text import integer_token, strip_outer_space

_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def typed_records(records: DataFrame, schema: T.StructType, permissive: bool = False,
                  skip: Column | None = None) -> DataFrame:
    """Columns of the declared types from ``fields``, an array of texts.

    An empty field is null. A missing field or a value that does not convert fails the
    job, even if rows are only counted, because the check is a filter; with
    ``permissive`` it becomes null instead. Records for which ``skip`` holds are left out.
    """
    values, checks = [], F.lit(True)
    for at, field in enumerate(schema.fields):
        raw = F.get("fields", F.lit(at))
        text = F.nullif(raw, F.lit(""))
        value = text if isinstance(field.dataType, T.StringType) else (
            strip_outer_space(text).try_cast(field.dataType))
        values.append(value.alias(field.name))
        checks = F.when(raw.isNull() | (text.isNotNull() & value.isNull()), F.raise_error(
            F.concat(F.lit(f"bad or missing {field.name}: "), F.coalesce(raw, F.lit("<missing>"))))
        ).otherwise(checks)
    kept = F.lit(True) if permissive else checks
    if skip is not None:
        kept = F.when(skip, F.lit(False)).otherwise(kept)
    return records.where(kept).select(*values)


def _records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``fields`` of every line that is not blank; quotes are ordinary characters."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    # Exploded, a line is split once; as a plain column, it would be for each use of a field.
    return lines.select(F.explode(F.array(F.split("value", rf"\Q{sep}\E", -1))).alias("fields"))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   permissive: bool = False) -> DataFrame:
    """Headerless delimited text, one record per line, no quoting.

    Extra trailing fields are ignored; a missing or malformed field fails the
    job unless ``permissive``.
    """
    return typed_records(_records(spark, path, sep), schema, permissive)


def scan_joined_csv(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ",") -> DataFrame:
    """Typed records of headed exports that were joined end to end, no quoting.

    Every line whose first field is the first column's name is a header, wherever it
    stands. A missing or malformed field fails the job.
    """
    header = F.get("fields", F.lit(0)) == F.lit(schema.fields[0].name)
    return typed_records(_records(spark, path, sep), schema, skip=header)


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Drop every row whose first column equals that column's name."""
    first = df.columns[0]
    return df.where(~F.col(first).eqNullSafe(F.lit(first)))


def scan_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose first line names the fields; values stay text; header repeats dropped."""
    raw = (spark.read.option("header", "true").option("escape", '"')
           .option("inferSchema", "false").csv(path))
    return drop_repeated_headers(raw)


def scan_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with quoted fields: commas inside quotes kept, every double quote
    deleted and each cell trimmed; a cell left empty is null.

    A line with too few or too many fields fails the job, even if rows are only counted.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("inferSchema", "false").option("mode", "FAILFAST")
           .option("columnPruning", "false").csv(path))
    cleaned = raw.select(*[F.nullif(F.regexp_replace(
        F.replace(F.col(c), F.lit('"'), F.lit("")), r"^[\x00-\x20]+|[\x00-\x20]+$", ""),
        F.lit("")).alias(c) for c in raw.columns])
    return drop_repeated_headers(cleaned)


def scan_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the data (one extra pass)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def column_types(df: DataFrame) -> DataFrame:
    """``position, name, type, filled`` of each column of texts, judged by all rows.

    A column is ``integer`` if every non-empty value is one of 64 bits, else ``double`` if
    every one is a number, else ``string``, as is a column without values. One pass counts
    for all columns.
    """
    def judged(at: int, name: str) -> Column:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        filled = F.count(value)
        integers = F.count(F.when(integer_token(value), 1))
        numbers = F.count(F.when(value.rlike(_NUMBER), 1))
        kind = (F.when(filled == 0, "string").when(integers == filled, "integer")
                .when(numbers == filled, "double").otherwise("string"))
        return F.struct(F.lit(at).alias("position"), F.lit(name).alias("name"),
                        kind.alias("type"), filled.alias("filled"))

    judgements = F.array(*[judged(at, name) for at, name in enumerate(df.columns)])
    return df.agg(judgements.alias("columns")).select(F.inline("columns"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line``: text lines with an id that increases in file order.

    The id comes from ``monotonically_increasing_id``: increasing within a
    split and across splits of the same files, which is all the adjacency
    parser needs to keep a hero's lines in order. Invalid UTF-8 is kept as
    read and repaired by the name parser.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))

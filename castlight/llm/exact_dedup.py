"""Exact duplicates: frequent texts leave map-side, the rest meet in a shuffle.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Only SHA-256 digests travel. A Misra-Gries summary
names the few digests that may be very frequent. Their groups are counted
exactly, and the resulting winners, never more than the summary's counters,
are broadcast, so a text that fills a third of the table is settled where its
rows already are. All other digests are grouped by an ordinary shuffle.

Null texts count as empty. A row without an id wins only over other rows
without one. Rows that repeat both id and text keep exactly one of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlight.llm.corpus import stored

#: Counters of a summary: every digest on more than 1/COUNTERS of the rows is found.
COUNTERS = 1000

# Runs that are not already a single space; leaving those alone saves most of the work.
_SPACE_RUNS = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with each run of white space as one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE_RUNS, " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def _shrink(held: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """Misra-Gries reduction: lower all counters by the first one that has no place."""
    if len(held) <= counters:
        return held
    cut = sorted(held.values(), reverse=True)[counters]
    return {key: n - cut for key, n in held.items() if n > cut}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them every one on over 1/counters of the rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            held = Counter(_shrink(held, counters))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
            ["digest", "n"])

    merged = (digests.select("digest").mapInArrow(summarise, "digest binary, n long")
              .groupBy("digest").agg(F.sum("n").alias("n")))
    best = merged.orderBy(F.desc("n"), "digest").limit(counters + 1)
    held = _shrink({bytes(r["digest"]): r["n"] for r in best.collect()}, counters)
    return digests.sparkSession.createDataFrame(list(held.items()), "digest binary, n long")


def _winners(digests: DataFrame, first: Column, counters: int) -> DataFrame:
    """Exact size and first row of each frequent digest that has copies."""
    frequent = frequent_digests(digests, counters).select("digest")
    return (digests.join(F.broadcast(frequent), "digest", "left_semi")
            .groupBy("digest").agg(F.min(first).alias("winner"), F.count(F.lit(1)).alias("size"))
            .where("size > 1"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest``: one row for each row of ``docs``."""
    rows = stored(docs.select(F.col(id_col).alias("doc_id"),
                              text_digest(F.col(text_col)).alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id()), "exact-dedup")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    winners = F.broadcast(stored(_winners(rows, first, counters), "exact-dedup"))
    same = Window.partitionBy("digest")
    settled = rows.join(winners, "digest")
    others = (rows.join(winners, "digest", "left_anti")
              .withColumns({"winner": F.min(first).over(same),
                            "size": F.count(F.lit(1)).over(same)}))
    return settled.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """``docs`` without the rows that repeat the text of a row with a smaller id."""
    digest, settled, place = "__digest", "__settled", "__place"
    rows = docs.withColumn(digest, text_digest(F.col(text_col)))
    digests = stored(rows.select(F.col(id_col).alias("doc_id"), F.col(digest).alias("digest")),
                     "exact-dedup")
    winners = _winners(digests, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id"),
                       counters)
    winners = stored(winners.select(F.col("digest").alias(digest),
                                    F.col("winner.doc_id").alias(settled)), "exact-dedup")
    # Copies of frequent texts go before the shuffle; only the winner's own row passes on.
    left = (rows.join(F.broadcast(winners.withColumn("__frequent", F.lit(True))), digest, "left")
            .where(F.col("__frequent").isNull() | F.col(id_col).eqNullSafe(F.col(settled))))
    order = Window.partitionBy(digest).orderBy(
        F.col(id_col).asc_nulls_last(), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    return (left.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

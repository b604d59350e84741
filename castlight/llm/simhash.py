"""Near duplicates by SimHash, found with pigeonring filtering.

A 64-bit fingerprint is cut into a ring of eight segments. If two fingerprints
differ in at most ``limit`` bits, then some segment starts a chain in which,
for every length l, the first l segments together differ in at most
floor(l * limit / 8) bits. The longest chain whose budget is zero must
therefore match exactly, and among the segments up to the longest chain of
budget one at most one may differ. Those segments make the join keys: at three
bits, 24 keys of 32 matching bits for each fingerprint. Within a key, the
longer chains are held against their budgets before the full distance is.

Equal fingerprints are one class from the start, and what leaves a key's run
is a spanning forest of its links, so a large group of near copies makes links
in proportion to its size, not to its square. A run too long for one task is not
compared there: its members go on to a next round under keys with more bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import ROW_HASH, row_hash, stored, utf8
from castlight.operators.graph import connected_components

SEGMENTS, WIDTH = 8, 8
SEED = 42
LONGEST_RUN = 1 << 14  # fingerprints of one key that a task compares with each other
ROUNDS = 3  # in the last one runs are compared at any length; few bits are left free by then
_BLOCK = 1 << 16  # shingles hashed at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at:at + _BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    packed = np.packbits(2 * ones > total, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``doc_id, row, fingerprint`` (signed 64 bits) of every row; null text counts as empty.

    ``row`` is a hash that tells rows with the same id apart (see ``row_hash``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle) for text in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.int64())], ["doc_id", "row", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       row_hash(F.col(id_col), F.col(text_col)).alias("row"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, row {ROW_HASH}, fingerprint long")


def _chain_mask(start: int, segments: list[int]) -> int:
    """The bits of the given segments, counted around the ring from ``start``."""
    return sum(((1 << WIDTH) - 1) << WIDTH * ((start + i) % SEGMENTS) for i in segments)


def ring_keys(limit: int) -> list[tuple[int, int]]:
    """``(start, mask)`` of each key: bits that must match exactly for that chain."""
    budget = [length * limit // SEGMENTS for length in range(SEGMENTS + 1)]
    exact, nearly = budget.count(0) - 1, sum(b <= 1 for b in budget) - 1
    # Among the segments after the exact ones, any one may differ; leave out each in turn.
    return [(start, _chain_mask(start, [i for i in range(nearly) if i != odd]))
            for start in range(SEGMENTS) for odd in range(exact, nearly)]


def _within_budgets(one: np.uint64, others: np.ndarray, start: int, limit: int) -> np.ndarray:
    """Which of ``others`` keep to the budget of every chain from ``start``, then of the ring."""
    differing = others ^ one
    passed = np.arange(len(others))
    for length in range(2, SEGMENTS + 1):
        mask = np.uint64(_chain_mask(start, list(range(length))))
        if length * limit // SEGMENTS > 1:  # shorter chains are settled by the key
            near = np.bitwise_count(differing[passed] & mask) <= length * limit // SEGMENTS
            passed = passed[near]
    return passed[np.bitwise_count(differing[passed]) <= limit]


def spanning_links(run: np.ndarray, start: int, limit: int) -> list[tuple[int, int]]:
    """Links that join the members of one key's run as far as their distances allow."""
    links, rest = [], run
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _within_budgets(one, rest, start, limit)
            if len(near):
                links += [(one, other) for other in rest[near]]
                reached += list(rest[near])
                rest = np.delete(rest, near)
    return links


def finer_keys(keys: list[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
    """For each key ``limit + 1`` longer ones, each with a part of the bits it leaves free.

    Two fingerprints of one key within ``limit`` bits agree in at least one of the parts.
    """
    finer = []
    for start, mask in keys:
        free = [bit for bit in range(64) if not mask >> bit & 1]
        finer += [(start, mask | sum(1 << bit for bit in free[part::limit + 1]))
                  for part in range(limit + 1)]
    return finer


def _compare_runs(keyed: DataFrame, keys: list[tuple[int, int]], limit: int,
                  longest: float) -> DataFrame:
    """``kind, src, dst``: links within the runs of equal ``kind, key``, where ``kind`` is null.

    Runs over ``longest`` come back as members under finer keys: their new kind, the
    fingerprint and its key. No more than such a run is held at a time.
    """
    def split(kind: int, run: np.ndarray) -> np.ndarray:
        numbers = range(kind * (limit + 1), (kind + 1) * (limit + 1))
        return np.concatenate([np.column_stack(
            [np.full(len(run), number, np.uint64), run, run & np.uint64(mask)])
            for number, (_, mask) in zip(numbers, finer_keys([keys[kind]], limit))])

    def found(kind: np.ndarray, key: np.ndarray, value: np.ndarray, begun: tuple | None):
        ends = np.append(np.flatnonzero((np.diff(key) != 0) | (np.diff(kind) != 0)) + 1, len(key))
        starts = np.append(0, ends[:-1])
        pairs, members = [], [np.empty((0, 3), np.uint64)]
        for lo, hi in zip(starts, ends):
            if hi - lo > longest or (kind[lo], key[lo]) == begun:
                members.append(split(int(kind[lo]), value[lo:hi]))
            elif hi - lo > 1:
                pairs += spanning_links(value[lo:hi], keys[kind[lo]][0], limit)
        near = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        rest = np.concatenate(members).view(np.int64)
        kinds = pa.concat_arrays([pa.nulls(len(near), pa.int32()), pa.array(rest[:, 0], pa.int32())])
        return pa.RecordBatch.from_arrays(
            [kinds, *(pa.array(np.append(near[:, i], rest[:, i + 1])) for i in (0, 1))],
            ["kind", "src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, key, value = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64)
        begun = None  # a run whose first members have gone on already
        for batch in batches:
            kind = np.append(kind, batch.column(0).to_numpy())
            key = np.append(key, batch.column(1).to_numpy())
            value = np.append(value, batch.column(2).to_numpy().view(np.uint64))
            if not len(key):
                continue
            # The last run may go on in the next batch, so it waits unless it is too long.
            last = (kind[-1], key[-1])
            cut = len(key) - int(((kind == last[0]) & (key == last[1])).sum())
            if len(key) - cut > longest or last == begun:
                cut = len(key)
            if cut:
                yield found(kind[:cut], key[:cut], value[:cut], begun)
                begun = last if cut == len(key) else None
                kind, key, value = kind[cut:], key[cut:], value[cut:]
        if len(key):
            yield found(kind, key, value, begun)

    return (keyed.select("kind", "key", "fingerprint").repartition("kind", "key")
            .sortWithinPartitions("kind", "key").mapInArrow(run, "kind int, src long, dst long"))


def links(classes: DataFrame, limit: int = 3, longest: int = LONGEST_RUN) -> DataFrame:
    """``src, dst``: links that connect distinct fingerprints within ``limit`` bits."""
    if not 0 <= limit < SEGMENTS:
        raise ValueError(f"the bit distance must be from 0 to {SEGMENTS - 1}")
    near = classes.sparkSession.createDataFrame([], "src long, dst long")
    if limit == 0:
        return near
    keys = ring_keys(limit)
    signed = [mask - (1 << 64) if mask >> 63 else mask for _, mask in keys]
    keyed = classes.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("kind", "key"))
    for turn in range(1, ROUNDS + 1):
        found = stored(_compare_runs(keyed, keys, limit, longest if turn < ROUNDS else math.inf),
                       "simhash")
        near = near.union(found.where("kind is null").select("src", "dst"))
        rest = found.where("kind is not null")
        if rest.isEmpty():
            break
        keyed = rest.select("kind", F.col("dst").alias("key"), F.col("src").alias("fingerprint"))
        keys = finer_keys(keys, limit)
    return near.distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, limit: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, row, kept_row`` of every row.

    Rows are in one component when a chain of fingerprints, each within
    ``limit`` bits of the next, joins them; it is named by its smallest id.
    Texts without words have fingerprint zero and link like any other.
    ``kept_row`` is the ``row`` of the one that stands for the component: that of the
    smallest id, or one without an id where none has any.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    classes = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "simhash")
    found = stored(links(classes, limit), "simhash")
    ends = found.select(F.col("src").alias("id")).union(found.select("dst")).distinct()
    labels = connected_components(ends, found).withColumnRenamed("id", "fingerprint")
    joined = classes.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first").alias("kept"))
    of_print = joined.join(least, "component").select("fingerprint", "kept")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", "fingerprint", F.col("kept.doc_id").alias("component_id"), "row",
        F.col("kept.row").alias("kept_row"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, limit: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest id.

    Rows are told apart by id and text, so an id that is missing or stands on several
    texts saves no copy. Of rows that repeat both, one stays.
    """
    groups = stored(near_copy_groups(docs, id_col, text_col, shingle, limit)
                    .select("row", "kept_row"), "simhash")
    rows = docs.withColumn("__row", row_hash(F.col(id_col), F.col(text_col)))
    left = rows.join(groups.where("row != kept_row").select(F.col("row").alias("__row")).distinct(),
                     "__row", "left_anti")
    again = (groups.where("row = kept_row").groupBy(F.col("row").alias("__row"))
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__row"))
    if not again.isEmpty():
        left = left.join(again, "__row", "left_anti").unionByName(
            left.join(again, "__row", "left_semi").dropDuplicates(["__row"]))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])

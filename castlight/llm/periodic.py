"""Runs: stretches of words that repeat with a period, four times or more.

Suffixes of a text that start with the same words form a class. Classes are united in order
of decreasing common length, each holding its positions in order. Positions ``i`` and
``i + q`` that become neighbours in a class whose members share at least ``3 * q`` words
start a run of period ``q``. A smaller period would have put another position between them
before, so the first pair found for a run has its smallest period.

Texts are taken together in groups. Every text has word numbers of its own, so no suffix is
like one of another text, and sorting many short texts costs as little as one long one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import utf8

LEAST_WORDS = 6    # in a run
LEAST_REPEATS = 4  # of its period, whole
_GROUP_WORDS = 500_000
_SHARED = 4        # words that two suffixes share before they are compared further

RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word: where it first stands in its text, counted over all texts."""
    parts, at = [np.empty(0, np.int64)], 0
    for words in texts:
        first: dict[bytes, int] = {}
        parts.append(np.fromiter(map(first.setdefault, words, range(at, at + len(words))),
                                 np.int64, len(words)))
        at += len(words)
    return np.concatenate(parts)


def _ranked(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's place in sorted order, and the positions that share ``_SHARED`` words.

    The length compared doubles in each step, and only suffixes that still equal another
    one go on.
    """
    n = len(words)
    rank, alive, length, shared = np.zeros(n, np.int64), np.arange(n), 0, np.empty(0, np.int64)
    following = words
    while len(alive):
        order = np.argsort(rank[alive] * (n + 1) + following, kind="stable")
        alive, following = alive[order], following[order]
        old = rank[alive]
        moved = np.append(True, old[1:] != old[:-1])
        new = moved | np.append(True, following[1:] != following[:-1])
        at = np.arange(len(alive))
        first = np.maximum.accumulate(np.where(new, at, 0))
        rank[alive] = old + first - np.maximum.accumulate(np.where(moved, at, 0))
        single = new & np.append(new[1:], True)
        alive = alive[~single]
        length = 2 * length or 1
        if length == _SHARED:
            shared = np.sort(alive)
        ahead = alive + length
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
    return rank, shared


def _common(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``shared, one, other``: suffixes next to each other in sorted order, most shared first."""
    rank, positions = _ranked(words)
    if not len(positions):
        return []
    sorted_suffixes = np.empty(len(words), np.int64)
    sorted_suffixes[rank] = np.arange(len(words))
    before = np.where(rank[positions] > 0, sorted_suffixes[rank[positions] - 1], -1)
    text, n, found = memoryview(words), len(words), []
    shared, last = 0, -2
    for one, other in zip(positions.tolist(), before.tolist()):
        # A suffix shares at most one word less than the suffix before it did.
        shared = max(shared - 1, 0) if one == last + 1 else 0
        last = one
        if other < 0:
            shared = 0
            continue
        most = n - max(one, other)
        while shared < most and text[one + shared] == text[other + shared]:
            shared += 1
        if shared >= LEAST_WORDS - 1:
            found.append((shared, one, other))
    found.sort(key=lambda pair: -pair[0])
    return found


def _met(small: list[int], large: list[int]) -> Iterator[tuple[int, int]]:
    """Neighbours in the union of two ordered sets that come from different ones."""
    at = [bisect_left(large, p) for p in small]
    for i, (p, k) in enumerate(zip(small, at)):
        if k and (not i or at[i - 1] != k):
            yield large[k - 1], p
        if k < len(large) and (i + 1 == len(at) or at[i + 1] != k):
            yield p, large[k]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by start, then period."""
    runs, text, sets = [], memoryview(words), {}
    for shared, one, other in _common(words):
        small, large = (sets.get(p) or [p] for p in (one, other))
        if len(small) > len(large):
            small, large = large, small
        for p, q in _met(small, large):
            period = q - p
            if (LEAST_REPEATS - 1) * period <= shared and (not p or text[p - 1] != text[q - 1]):
                runs.append((p, shared + period, period))
        if len(small) * 8 < len(large):
            for p in small:
                insort(large, p)
        else:
            large += small
            large.sort()
        for p in (one, other, *small):
            sets[p] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _groups(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(text.split())
        size += len(held[-1])
        if size >= _GROUP_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapsed(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Each text's runs, and the text without their repeats, its words joined by one space."""
    for group in _groups(texts):
        ends = np.cumsum([len(words) for words in group])
        found = find_runs(numbered(group))
        of = np.searchsorted(ends, [start for start, _, _ in found], side="right").tolist()
        runs: list[list[tuple[int, int, int]]] = [[] for _ in group]
        for text, (start, length, period) in zip(of, found):
            runs[text].append((start - int(ends[text]) + len(group[text]), length, period))
        for words, own in zip(group, runs):
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            yield own, b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, text``: every row's runs, and its text with one period left of each.

    A run is a stretch of words with smallest period q, at least 6 words and 4 q long, that no
    neighbouring word extends. ``runs`` has their start (counted in words from 0), length and
    period, by start, then period. Words are what ASCII white space separates. Null text
    counts as empty; ids may be null or repeat, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            found = list(collapsed(utf8(batch.column(1))))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own, _ in found]
            texts = pa.array([text for _, text in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, kind), texts.cast(pa.string())],
                ["doc_id", "runs", "text"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, runs {RUNS}, text string")

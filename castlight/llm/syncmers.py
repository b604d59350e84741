"""Document fingerprints from closed syncmers, in built-in functions only.

A text is cut into short pieces, each up to and including an "a", a space or a character
beyond ASCII, at most eight characters long. Of all runs of five pieces, a fingerprint keeps
those whose smallest inner pair of pieces, by hash, lies at one of the run's two ends.
Whether a run is kept depends on nothing outside it, so a passage has the same anchors
wherever it stands, and at least one in each three runs. Anchors keep their order, which lets
two texts be aligned. Texts of every length and script, spaced or not, have the same kind of
anchors; a run is some fifteen letters long, so even single sentences have several.

A text of fewer pieces is one anchor. White space counts as one space, case does not count.
The pair after the last piece is that piece alone. Null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlight.llm.corpus import bound

PAIRS = 4          # pairs of pieces in a run
RUN = PAIRS + 1    # pieces in a run
_PIECE = r"(?s)[^a \x{80}-\x{10FFFF}]{0,7}."


def _from(items: Column, start: int | Column) -> Column:
    return F.slice(items, start, F.size(items))


def _least_of_four(pairs: Column) -> Column:
    """For each position the least value from there to three places on."""
    def wider(items: Column, by: int) -> Column:
        return F.zip_with(items, _from(items, 1 + by), lambda a, b: F.least(a, b))

    return bound(wider(pairs, 1), lambda two: wider(two, 2))


def _syncmers(pieces: Column) -> Column:
    """Hashes of the closed syncmers of a list of pieces, in order."""
    def kept(pairs: Column, least: Column) -> Column:
        def anchor(at: Column) -> Column:
            ends = F.least(F.element_at(pairs, at), F.element_at(pairs, at + (PAIRS - 1)))
            inner = (F.element_at(pairs, at + i) for i in range(0, PAIRS, 2))
            return F.when(ends == F.element_at(least, at),
                          F.hash(*inner, F.element_at(pairs, at + (PAIRS - 1))))

        starts = F.sequence(F.lit(1), F.size(pairs) - PAIRS)
        return F.filter(F.transform(starts, anchor), lambda a: a.isNotNull())

    return bound(pieces, lambda pieces: F.when(
        F.size(pieces) < RUN, F.array(F.hash(pieces))).otherwise(
        bound(F.zip_with(pieces, _from(pieces, 2), lambda a, b: F.xxhash64(a, b)),
              lambda pairs: bound(_least_of_four(pairs), lambda least: bound(
                  kept(pairs, least), lambda found: F.when(F.size(found) > 0, found)
                  .otherwise(F.array(F.hash(pairs))))))))


def anchors(text: Column) -> Column:
    """32-bit hashes of a text's closed syncmers, in order."""
    plain = F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")))
    return _syncmers(F.regexp_extract_all(plain, F.lit(_PIECE), 0))


def _aligned(one: Column, other: Column) -> Column:
    """Number of anchors that two lists share at the offset most of them agree on."""
    def placed(found: Column, side: int) -> Column:
        return F.transform(found, lambda a, at: F.struct(
            a.alias("anchor"), F.lit(side).alias("side"), at.alias("at")))

    def firsts(places: Column) -> Column:  # repeats are paired by where they first stand
        return F.filter(places, lambda p, i: (i == 0) | (
            F.struct(p["anchor"], p["side"]) != F.struct(
                F.get(places, i - 1)["anchor"], F.get(places, i - 1)["side"])))

    def offsets(places: Column) -> Column:
        return F.sort_array(F.filter(F.zip_with(places, _from(places, 2), lambda a, b: F.when(
            a["anchor"] == b["anchor"], b["at"] - a["at"])), lambda d: d.isNotNull()))

    def commonest(offsets: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(offsets) - 1), lambda i: (i == 0) | (
            F.get(offsets, i) != F.get(offsets, i - 1)))
        return bound(starts, lambda starts: F.array_max(F.zip_with(
            starts, _from(starts, 2), lambda a, b: F.struct(
                (F.coalesce(b, F.size(offsets)) - a).alias("n"),
                F.get(offsets, a).alias("offset"))))["offset"])

    def equal(offset: Column) -> Column:
        return F.size(F.filter(F.zip_with(
            _from(one, F.greatest(F.lit(1), 1 - offset)),
            _from(other, F.greatest(F.lit(1), 1 + offset)), lambda a, b: a == b), lambda e: e))

    places = F.sort_array(F.concat(placed(one, 0), placed(other, 1)))
    return F.when(F.arrays_overlap(one, other), bound(places, lambda places: bound(
        firsts(places), lambda first: bound(offsets(first), lambda found: bound(
            commonest(found), equal))))).otherwise(0)


def likeness(one: Column, other: Column) -> Column:
    """Anchors shared at a common offset as a part of the longer fingerprint's: 0 to 1."""
    return bound(one, lambda a: bound(other, lambda b: _aligned(a, b)
                 / F.greatest(F.size(a), F.size(b))))


def printed(found: Column) -> Column:
    """Anchors as a string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.lpad(
        F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")

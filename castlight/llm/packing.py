"""Packing documents into training sequences by lexical retrieval.

Every document becomes token ids and an end mark. Whole windows of a long
document are sequences as they are; what is left over is packed. The remainders
are dealt into shards, each with a BM25 inverted index over its token ids. A seed
takes up a window, and the index returns unused neighbours that fill it, best
first; the last one is cut to fit and its rest is the next seed. So only the last
window of a shard is not full.

Document frequencies and the mean length come from all remainders, so scores do
not depend on the shard. They are one number for each id of the vocabulary.

The number of shards grows with the tokens, so texts are dealt by content: each one
joins the group with the most similar centre, by short random projections of their
weighted terms. Groups form around some texts first, then around the mean of all texts that
joined them, and their sizes are counted over all texts. Centres are looked up in two steps,
first by block, then within it; their number is fixed, so neither the tasks' memory nor the
work for a text grows with the corpus.
Groups keep together and lie beside similar ones; only one of more than half a shard may be
split. So related texts meet, and neither a hot source nor copies overfill a shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm import bpe
from castlight.llm.corpus import small_batches, stored

K1, B = 1.2, 0.75
SHARD_TOKENS = 1_000_000
SKETCH = 64                # numbers in the projection of a text
GROUPS = 4096              # of similar texts, about, and
BLOCK = 64                 # how many of their centres are compared together
_COMMON = 1 / 16           # of a shard's texts hold a term whose weights are kept as a full row
_LONG = 50_000             # characters of white space, or of a word, for the compiled encoder
_ENDLESS = re.compile(rf"(?<!\s)\s{{{_LONG}}}|(?<!\S)\S{{{_LONG}}}")
_HELD = 1 << 20            # bytes of ids that a task gathers before it hands them on
_PIECE = "doc_id long, doc_tokens long, start long, length long, ids binary"


class _Tokens(dict):
    """Ids of recent words, each with the space before it."""

    def __init__(self, codec: bpe.ByteBPE):
        super().__init__()
        self._codec, self._encoding = codec, codec.compiled()

    def encode(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all")
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 32:
            if len(self) >= 1_000_000:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(text) >= _LONG and _ENDLESS.search(text):
            return b"".join(self._codec.encode(text))
        # A space after a character that is none always starts a new piece.
        if bpe.SPACE_BEFORE_SPACE.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _tokens(path: str) -> _Tokens:
    return _Tokens(bpe.load(path))


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int,
         end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts in ``batches``, handed on as soon as they hold ``_HELD`` bytes of ids."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
            ["doc_id", "doc_tokens", "start", "length", "ids"])

    tokens, mark, step = _tokens(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * window
    for batch in batches:
        rows, held = [], 0
        for doc, text in zip(*batch.columns):  # one text at a time becomes a string
            ids, doc = tokens.text(text.as_py() or "") + mark, doc.as_py()
            for at in range(0, len(ids), step):
                piece = ids[at:at + step]
                rows.append((doc, len(ids) // 4, at // 4, len(piece) // 4, piece))
                held += len(piece)
                if held >= _HELD:
                    yield table(rows)
                    rows, held = [], 0
        if rows:
            yield table(rows)


def pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each document's ids in pieces of ``window``, the last one usually shorter."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _cut(batches, tokenizer, window, end_id), _PIECE)


def document_frequencies(rest: DataFrame, vocabulary: int) -> np.ndarray:
    """Number of remainders that hold each token id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen[np.unique(np.frombuffer(ids.as_buffer(), "<u4"))] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["id", "n"])

    counted = rest.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n"))
    found = np.zeros(vocabulary, np.int64)
    for i, n in counted.collect():  # at most one row for each id of the vocabulary
        found[i] = n
    return found


@lru_cache(maxsize=2)
def _directions(vocabulary: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((vocabulary, SKETCH), np.float32)


def _sketches(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Unit vectors, the closer the more telling terms two texts share."""
    directions, rows = _directions(len(idf)), np.zeros((len(texts), SKETCH), np.float32)
    for row, ids in zip(rows, texts):
        terms, n = np.unique(np.frombuffer(ids.as_buffer(), "<u4"), return_counts=True)
        row[:] = (idf[terms] * (n / (n + K1)).astype(np.float32)) @ directions[terms]
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _side_by_side(points: np.ndarray) -> np.ndarray:
    """Order of the points that halves them again and again, between two that lie far apart."""
    if len(points) < 3:
        return np.arange(len(points))
    one = points[np.linalg.norm(points - points.mean(0), axis=1).argmax()]
    other = points[np.linalg.norm(points - one, axis=1).argmax()]
    order = np.argsort(points @ (other - one), kind="stable")
    return np.concatenate([half[_side_by_side(points[half])]
                           for half in np.array_split(order, 2)])


class _Centres:
    """Centres of groups of texts, similar ones side by side."""

    def __init__(self, points: np.ndarray):
        points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        self._points = points[_side_by_side(points)].astype(np.float32)
        self._blocks = range(0, len(points), BLOCK)
        self._middles = np.array([self._points[at:at + BLOCK].mean(0) for at in self._blocks])

    def __len__(self) -> int:
        return len(self._points)

    def nearest(self, sketches: np.ndarray) -> np.ndarray:
        """Number of the group that each text joins."""
        found = np.zeros(len(sketches), np.int64)
        near = (sketches @ self._middles.T).argmax(1)
        for block in np.unique(near):
            own, first = np.flatnonzero(near == block), self._blocks[block]
            found[own] = first + (sketches[own] @ self._points[first:first + BLOCK].T).argmax(1)
        return found


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, SKETCH)


def _means(sketched: DataFrame, centres: _Centres) -> np.ndarray:
    """Sum of the sketches of all texts of each group that has any; its mean points the same way."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((len(centres), SKETCH)), np.zeros(len(centres), bool)
        for batch in batches:
            vectors = _vectors(batch.column(0))
            group = centres.nearest(vectors)
            np.add.at(total, group, vectors)
            seen[group] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.flatnonzero(seen)), pa.array(list(total[seen]), pa.list_(pa.float64()))],
            ["group", "total"])

    sums = (sketched.select("sketch").mapInArrow(add, "group long, total array<double>")
            .groupBy("group").agg(*[F.sum(F.col("total")[i]) for i in range(SKETCH)]))
    return np.array(sorted(map(tuple, sums.collect())))[:, 1:]


def deal(rest: DataFrame, n: int, idf: np.ndarray, shards: int) -> DataFrame:
    """The ``n`` rows of ``rest`` with a ``shard`` each, similar texts in the same one."""
    if shards == 1:
        return rest.withColumn("shard", F.lit(0))

    @F.arrow_udf("binary")
    def sketch(ids: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for v in _sketches(ids, idf)], pa.binary())

    with small_batches(rest.sparkSession):
        sketched = stored(rest.withColumn("sketch", sketch("ids")), "packing")
    first = sketched.where(F.pmod(F.xxhash64("row"), F.lit(n)) < GROUPS).select("row", "sketch")
    found = sorted(first.collect()) or [sketched.select("row", "sketch").first()]
    centres = _Centres(_means(sketched, _Centres(_vectors(pa.array([v for _, v in found])))))

    @F.arrow_udf("long")
    def group_of(sketches: pa.Array) -> pa.Array:
        return pa.array(centres.nearest(_vectors(sketches)))

    sizes = np.zeros(len(centres))
    for group, size in (sketched.select(group_of("sketch").alias("group"), "length")
                        .groupBy("group").agg(F.sum("length")).collect()):
        sizes[group] = size
    sizes *= shards / sizes.sum()  # in shards
    starts = np.cumsum(sizes) - sizes

    @F.arrow_udf("int")
    def place(sketches: pa.Array, rows: pa.Array) -> pa.Array:
        group = centres.nearest(_vectors(sketches))
        # Multiples of the golden ratio spread a large group's rows evenly.
        spread = (rows.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) / 2.0 ** 64
        within = np.where(sizes[group] > 0.5, spread, 0.5)
        return pa.array(np.minimum(starts[group] + within * sizes[group], shards - 1).astype(np.int32))

    return sketched.withColumn("shard", place("sketch", "row")).drop("sketch")


class _Index:
    """BM25 inverted index over the remainders of one shard."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        counted = [np.unique(ids, return_counts=True) for ids in texts]
        lengths = np.array([len(ids) for ids in texts])
        sizes = [len(terms) for terms, _ in counted]
        terms, n = (np.concatenate(column) for column in zip(*counted))
        of = np.repeat(np.arange(len(texts)), sizes)
        norm = K1 * (1 - B + B * lengths[of] / mean_length)
        weight = (idf[terms] * n * (K1 + 1) / (n + norm)).astype(np.float32)
        self._terms = np.split(terms, np.cumsum(sizes)[:-1])
        # Lists of common terms are full rows, which add up faster; the others name their texts.
        seen = np.bincount(terms, minlength=len(idf))
        common = np.flatnonzero(seen > _COMMON * len(texts))
        self._row = np.full(len(idf), -1)
        self._row[common] = np.arange(len(common))
        full = self._row[terms] >= 0
        self._rows = np.zeros((len(common), len(texts)), np.float32)
        self._rows[self._row[terms[full]], of[full]] = weight[full]
        order = np.flatnonzero(~full)
        order = order[np.argsort(terms[order], kind="stable")]
        self._docs, self._weights = of[order], weight[order]
        self._starts = np.append(0, np.cumsum(np.where(self._row < 0, seen, 0)))
        self.used = np.zeros(len(texts), bool)

    def neighbours(self, seed: int, n: int = 16) -> list[int]:
        """Up to ``n`` unused documents that share terms with ``seed``, best first."""
        terms = self._terms[seed]
        rows = self._row[terms]
        scores, rare = self._rows[rows[rows >= 0]].sum(axis=0), terms[rows < 0]
        sizes = self._starts[rare + 1] - self._starts[rare]
        at = np.repeat(self._starts[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores += np.bincount(self._docs[at], self._weights[at], len(scores))
        scores[self.used] = 0
        best = np.argpartition(-scores, n)[:n] if len(scores) > n else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))].tolist()


def fill_windows(texts: list[np.ndarray], idf: np.ndarray, mean_length: float,
                 window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``text, from, length, sequence, offset`` of each piece put into a window."""
    index, sequence, offset, first = _Index(texts, idf, mean_length), 0, 0, 0
    seed, waiting = None, []
    while True:
        if not waiting and seed is not None:
            waiting = index.neighbours(seed)[::-1]
        if waiting:
            text = waiting.pop()
        else:  # nothing related is left: go on with the next unused one
            while first < len(texts) and index.used[first]:
                first += 1
            if first == len(texts):
                return
            text = first
        index.used[text] = True
        seed, at = text if seed is None else seed, 0
        while at < len(texts[text]):
            length = min(window - offset, len(texts[text]) - at)
            yield text, at, length, sequence, offset
            at, offset = at + length, offset + length
            if offset == window:  # a rest, if any, seeds the next window
                sequence, offset, waiting = sequence + 1, 0, []
                seed = text if at < len(texts[text]) else None


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text",
         shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``doc_id, doc_tokens, start, length, ids, sequence_id, offset``: one row for each piece.

    ``ids`` are little-endian 32-bit integers. Every id of every document, its end
    mark included, is in exactly one piece; null text counts as empty. Rows that
    repeat an id are documents of their own. An empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        cut = stored(pieces(docs, tokenizer, window, end_id, id_col, text_col)
                     .withColumn("row", F.monotonically_increasing_id()), "packing")
        rest = cut.where(F.col("length") < window)
        n, total = rest.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        known = document_frequencies(rest, max(bpe.load(tokenizer).vocabulary, end_id + 1))
    idf = np.log1p((n - known + 0.5) / (known + 0.5)).astype(np.float32)
    shards, mean_length = max(1, round(total / shard_tokens)), total / max(n, 1)

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        texts = [np.frombuffer(ids, "<u4") for ids in shard.column("ids").to_pylist()]
        text, at, length, sequence, offset = (
            np.array(c, np.int64) for c in zip(*fill_windows(texts, idf, mean_length, window)))
        took = shard.take(pa.array(text))
        number = (took.column("shard").to_numpy().astype(np.int64) << 32) + sequence
        return pa.table({
            "doc_id": took.column("doc_id"), "doc_tokens": took.column("doc_tokens"),
            "start": took.column("start").to_numpy() + at, "length": length,
            "ids": [texts[t][a:a + n].tobytes() for t, a, n in zip(text, at, length)],
            "sequence_id": 2 * number + 1, "offset": offset})

    packed = deal(rest, n, idf, shards).groupBy("shard").applyInArrow(run, f"{_PIECE}, sequence_id long, offset long")
    whole = cut.where(F.col("length") == window).select(
        *[c for c in cut.columns if c != "row"], (2 * F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(packed)

"""Interpolated modified Kneser-Ney bigram model over whole corpora.

Words become 64-bit hashes. Tasks count the bigrams of their texts and send sorted
runs of them to shards; each shard merges its runs and writes sorted hash arrays with
their counts. A shard holds the bigrams of a range of first words and of second words, so
even the successors of the most frequent word are spread. A second exchange gathers, for
each word, how often it occurs, after how many different words, and how many words follow it
once, twice or more often. Scoring tasks map the arrays into memory and look their
words up by binary search; nothing of the model passes through the driver but file names
and totals.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import fresh_folder, stored, utf8

#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(1), np.uint64(2)
BLOCK_TOKENS = 2_000_000    # counted together before they are sent
SHARD_TEXT = 16 << 20       # bytes of text that a shard's bigrams come from, about
OPEN_FILES = 256            # that a scoring worker keeps mapped, however many there are
_LOW = np.uint64(0xFFFFFFFF)
_GRAM = np.dtype([("first", "<u8"), ("second", "<u8"), ("n", "<u4")])
_WORD = np.dtype([("word", "<u8"), ("n", "<u8"), ("after", "<u4"), ("once", "<u4"),
                  ("twice", "<u4"), ("often", "<u4")])


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words and of the end of the text."""
    words = text.lower().split()
    found = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(found, END)


def _write(folder: str, kind: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Store sorted keys, then their values, under a name that no other task uses."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{kind}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{root}/{name}") as out:
        for array in (keys, values):
            out.write(np.ascontiguousarray(array).tobytes())
    return name


@lru_cache(maxsize=OPEN_FILES)
def _mapped(folder: str, name: str, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a stored file, mapped into memory.

    A file in a remote store is mapped through an unnamed local copy, which goes with
    the worker.
    """
    where = urlsplit(folder)
    if where.scheme in ("", "file"):
        data = np.memmap(f"{unquote(where.path)}/{name}", np.uint8, "r")
    else:
        store, root = pa.fs.FileSystem.from_uri(folder)
        with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{root}/{name}") as remote:
            while part := remote.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    n = len(data) // (8 + kind.itemsize)
    return data[:8 * n].view(np.uint64), data[8 * n:].view(kind)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for a pair of hashes."""
    key = (first ^ (second << np.uint64(31) | second >> np.uint64(33))) * np.uint64(
        0x9E3779B97F4A7C15)
    return (key ^ key >> np.uint64(32)) + second


def _bins(bits: int, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(
        len(hashes), np.int64)


def _summed(rows: np.ndarray, order: np.ndarray, keys: list[str]) -> np.ndarray:
    """Rows sorted by ``order``, neighbours with equal ``keys`` merged by adding the rest."""
    if not len(rows):
        return rows
    rows = rows[np.argsort(order, kind="stable")]
    new = np.logical_or.reduce([rows[k][1:] != rows[k][:-1] for k in keys])
    starts = np.append(0, np.flatnonzero(new) + 1)
    merged = rows[starts].copy()
    for field in set(rows.dtype.names) - set(keys):
        merged[field] = np.add.reduceat(rows[field], starts)
    return merged


def _sent(rows: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One packed run for each shard; columns lie one after another, which compresses better."""
    order = np.argsort(shard, kind="stable")
    rows, shard = rows[order], shard[order]
    starts = np.append(0, np.flatnonzero(np.diff(shard)) + 1) if len(rows) else np.empty(0, int)
    parts = np.split(rows, starts[1:]) if len(rows) else []
    packed = [b"".join(part[f].tobytes() for f in rows.dtype.names) for part in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[starts], pa.int64()), pa.array(packed, pa.binary())], ["shard", "rows"])


def _unpacked(packed: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = []
    for run in packed:
        n, at = len(run) // kind.itemsize, 0
        part = np.empty(n, kind)
        for field in kind.names:
            part[field] = np.frombuffer(run, kind[field], n, at)
            at += n * kind[field].itemsize
        parts.append(part)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _bigrams(tokens: list[np.ndarray]) -> np.ndarray:
    rows = np.empty(sum(map(len, tokens)), _GRAM)
    rows["second"] = np.concatenate(tokens)
    rows["first"] = np.concatenate([np.append(START, t[:-1]) for t in tokens])
    rows["n"] = 1
    # Equal first words stand together, which makes the runs small once compressed.
    order = (rows["first"] & ~_LOW) | (mixed(rows["first"], rows["second"]) & _LOW)
    return _summed(rows, order, ["first", "second"])


def _discounts(seen: list[int]) -> list[float]:
    """Discounts for counts of 0, 1, 2 and more, from how many items have counts 1 to 4."""
    one, two, three, four = (max(n, 1) for n in seen)
    y = one / (one + 2 * two)
    raw = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    return [0.0, *(min(max(d, 0.1), top) for d, top in zip(raw, (0.95, 1.9, 2.9)))]


def _seen(n: np.ndarray) -> list[int]:
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


class Model:
    """The arrays of a trained model; small itself, so it travels with the tasks."""

    def __init__(self, folder: str, bits: int, grams: dict[int, str], words: dict[int, str],
                 totals: dict[str, int], discounts: list[float], lower: list[float],
                 lower_mass: float):
        self.folder, self.bits, self.grams, self.words = folder, bits, grams, words
        self.tokens, self.types, self.bigrams = (totals[k] for k in ("tokens", "types", "bigrams"))
        self.discounts, self.lower, self.lower_mass = discounts, lower, lower_mass

    def _find(self, files: dict[int, str], shard: np.ndarray, keys: np.ndarray,
              kind: np.dtype) -> np.ndarray:
        """Stored values of ``keys``, zero for unseen ones; each shard is searched in order."""
        found, order = np.zeros(len(keys), kind), np.lexsort([keys, shard])
        bounds = np.append(0, np.flatnonzero(np.diff(shard[order])) + 1)
        for at in np.split(order, bounds[1:]):
            if name := files.get(int(shard[at[0]])):
                stored_keys, values = _mapped(self.folder, name, kind)
                place = np.minimum(np.searchsorted(stored_keys, keys[at]), len(stored_keys) - 1)
                hit = stored_keys[place] == keys[at]
                found[at[hit]] = values[place[hit]]
        return found

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often training saw each bigram."""
        shard = (_bins(self.bits, first) << self.bits) + _bins(self.bits, second)
        return self._find(self.grams, shard, mixed(first, second), np.dtype("<u4"))

    def records(self, words: np.ndarray) -> np.ndarray:
        """The counts kept for each word."""
        return self._find(self.words, _bins(2 * self.bits, words), words, _WORD)


def train(docs: DataFrame, text_col: str = "text", shard_text: int = SHARD_TEXT) -> Model:
    """Count ``docs`` and store the model's arrays in the shared folder.

    Null texts count as empty: they hold one token, their end.
    """
    folder = fresh_folder(docs.sparkSession, "ngrams")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, round(np.log2(max(size, 1) / shard_text) / 2))  # 4 ** bits shards

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for text in chain.from_iterable(utf8(batch.column(0)) for batch in batches):
            held.append(word_hashes(text))
            waiting += len(held[-1])
            if waiting >= BLOCK_TOKENS:
                yield sent(held)
                held, waiting = [], 0
        if held:
            yield sent(held)

    def sent(tokens: list[np.ndarray]) -> pa.RecordBatch:
        rows = _bigrams(tokens)
        return _sent(rows, (_bins(bits, rows["first"]) << bits) + _bins(bits, rows["second"]))

    def merge(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        rows = _unpacked(group.column("rows").to_pylist(), _GRAM)
        rows = _summed(rows, mixed(rows["first"], rows["second"]), ["first", "second"])
        name = _write(folder, "grams", mixed(rows["first"], rows["second"]), rows["n"])
        words = np.zeros(2 * len(rows), _WORD)
        ahead, behind = words[:len(rows)], words[len(rows):]
        ahead["word"], ahead["once"], ahead["twice"] = rows["first"], rows["n"] == 1, rows["n"] == 2
        ahead["often"] = rows["n"] > 2
        behind["word"], behind["n"], behind["after"] = rows["second"], rows["n"], 1
        words = _summed(words, words["word"], ["word"])
        runs = _sent(words, _bins(2 * bits, words["word"]))
        note = pa.table({"shard": [shard], "rows": pa.array([None], pa.binary()), "name": [name],
                         "seen": [_seen(rows["n"])], "size": [len(rows)]})
        runs = pa.Table.from_batches([runs])
        return pa.concat_tables([note, runs], promote_options="default").select(
            ["shard", "rows", "name", "seen", "size"])

    def gather(group: pa.Table) -> pa.Table:
        rows = _unpacked(group.column("rows").to_pylist(), _WORD)
        rows = _summed(rows, rows["word"], ["word"])
        return pa.table({"shard": group.column("shard")[:1],
                         "name": [_write(folder, "words", rows["word"], rows)],
                         "tokens": [int(rows["n"].sum())], "types": [int((rows["n"] > 0).sum())],
                         "seen": [_seen(rows["after"])],
                         "size": [int(rows["after"].sum())],
                         "many": [int((rows["after"] > 2).sum())]})

    runs = texts.mapInArrow(count, "shard long, rows binary")
    merged = stored(runs.groupBy("shard").applyInArrow(
        merge, "shard long, rows binary, name string, seen array<long>, size long"), "ngrams")
    grams = merged.where("name is not null").select("shard", "name", "seen", "size").collect()
    words = stored(merged.where("name is null").select("shard", "rows").groupBy("shard").applyInArrow(
        gather, "shard long, name string, tokens long, types long, seen array<long>, size long,"
                " many long"), "ngrams").collect()

    def total(rows, field):
        return sum(r[field] for r in rows)

    def seen(rows):
        return [sum(r["seen"][k] for r in rows) for k in range(4)]

    lower = _discounts(seen(words))
    after = seen(words)
    taken = lower[1] * after[0] + lower[2] * after[1] + lower[3] * total(words, "many")
    bigrams = total(words, "size")
    return Model(folder, bits, {r["shard"]: r["name"] for r in grams},
                 {r["shard"]: r["name"] for r in words},
                 {"tokens": total(words, "tokens"), "types": total(words, "types"),
                  "bigrams": bigrams},
                 _discounts(seen(grams)), lower, taken / bigrams if bigrams else 1.0)


def _kept(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts - np.array(discounts)[np.minimum(counts, 3).astype(np.int64)]


def token_scores(model: Model, tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log10-probability of each token of some texts, and how often training saw it."""
    second = np.concatenate(tokens)
    first = np.concatenate([np.append(START, t[:-1]) for t in tokens])
    known, place = np.unique(np.append(second, START), return_inverse=True)
    words, start = model.records(known), place[-1]
    here, before = place[:-1], np.where(first == START, start, np.roll(place[:-1], 1))
    # What continuation counts gave up is shared evenly, by unseen words too.
    lower = (_kept(words["after"], model.lower) / max(model.bigrams, 1)
             + model.lower_mass / (model.types + 1))
    d = model.discounts
    taken = d[1] * words["once"] + d[2] * words["twice"] + d[3] * words["often"]
    context = words["n"].astype(float)
    context[start] = context[np.searchsorted(known, END)]  # texts start as often as they end
    total = context[before]
    seen = _kept(model.pairs(first, second), d) + taken[before] * lower[here]
    return np.log10(np.where(total > 0, seen / np.maximum(total, 1), lower[here])), words["n"][here]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    ``score`` is the text's log10-probability, its end included; perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of single words with 0.1 added
    to each count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), utf8(batch.column(1))
            for at in range(0, len(texts), 1000):
                tokens = [word_hashes(text) for text in texts[at:at + 1000]]
                scores, seen = token_scores(model, tokens)
                base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
                starts = np.cumsum([0, *map(len, tokens[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [ids[at:at + 1000], pa.array([len(t) for t in tokens], pa.int64()),
                     *(pa.array(np.add.reduceat(x, starts)) for x in
                       ((seen > 0).astype(np.int64), base, scores))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")

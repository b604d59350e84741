"""Language identification by Bayesian evidence fusion.

Letter trigrams give each text's likelihood under every language. Three more pieces
of evidence are fused with it: the language that the page's markup declares, the
suffix of its address, and its host. How reliable a declaration is, and which languages a
suffix or host carries, is learned from the texts themselves by grouped sums of their
posteriors. A host's prior is smoothed toward its suffix, the suffix's toward the whole
table, so new and sparse hosts borrow from what lies above them.

Trigrams are counted over all texts of known language. The model is one row of
fixed width for each language, which bounds what the tasks receive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlight.llm.corpus import stored, utf8

BUCKETS = 1 << 15
#: Trigrams overlap and repeat, so each counts for less than independent evidence would.
TEXT_WEIGHT = 0.2
#: Documents that the prior of the level above counts for.
PULL = 10.0
_BLOCK = 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 65 else b for b in range(256))
_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.S | re.I)


def _trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of all byte trigrams, block by block."""
    plain = np.frombuffer(text.translate(_LOWER), np.uint8)
    for at in range(0, max(len(plain) - 2, 0), _BLOCK):
        b = plain[at:at + _BLOCK + 2].astype(np.uint32)
        yield ((b[:-2] * 40503 ^ b[1:-1] * 9973 ^ b[2:] * 131) & (BUCKETS - 1)).astype(np.int64)


def visible_text(html: bytes) -> bytes:
    """A page's text without markup, scripts and comments."""
    return _HIDDEN.sub(b" ", html)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log-probability of every trigram bucket, for each language in ``lang_col``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for found in _trigrams(text):
                    np.add.at(counts, found, 1)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                ["lang", "bucket", "n"])

    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = (known.mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))
    model = {}
    for lang, counts in sorted(counted.collect()):
        n = np.full(BUCKETS, 0.5)
        for bucket, seen in counts:
            n[bucket] += seen
        model[lang] = np.log(n / n.sum())
    return model


def _likelihoods(texts: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` with ``evidence``: log-likelihoods by language in place of text and markup."""
    table = np.column_stack(list(model.values()))
    kept = ["own", "declared", "suffix", "host"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, markup in zip(utf8(batch.column("text")), batch.column("markup").to_pylist()):
                parts = [table[t].sum(axis=0) for t in _trigrams(
                    visible_text(text) if markup else text)]
                total = np.sum(parts, axis=0) if parts else np.zeros(len(model))
                found.append(((total - total.max()) * TEXT_WEIGHT).tolist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, pa.list_(pa.float64()))],
                [*kept, "evidence"])

    schema = texts.select(*kept).schema.add("evidence", T.ArrayType(T.DoubleType()))
    return texts.mapInArrow(run, schema)


def _posterior(logs: list[Column]) -> Column:
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = F.array(*[F.exp(x - top) for x in logs])
    return F.transform(parts, lambda p: p / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def identify(texts: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` without text and markup, with ``language`` and its ``probability``.

    Columns used are ``text``, ``markup`` (true if the text is HTML), ``declared``, ``suffix``
    and ``host``; the others pass through, whatever their names, but for earlier results of
    the same names. A null or empty one is no evidence, null text counts as empty. Texts
    without any evidence get the most common language, all texts null if ``model`` knows none.
    """
    found = ("language", "probability")
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in ("text", "markup", *found)]
    if not model:
        return texts.select(*kept, F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))
    langs, n = list(model), len(model)
    packed = texts.select(F.struct(*kept).alias("own"), "text", "markup", "declared", "suffix", "host")
    rows = stored(_likelihoods(packed, model), "language")
    rows = rows.withColumn("p", _posterior([F.col("evidence")[i] for i in range(n)]))
    sums = [F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(n)]
    groups = stored(rows.groupBy("suffix", "host", "declared").agg(*sums), "language")
    total = [F.sum(f"s{i}").alias(f"s{i}") for i in range(n)]
    whole = groups.agg(*total).first()
    overall = [(s or 0.0) + 1.0 for s in whole]
    share = [s / sum(overall) for s in overall]

    def smoothed(above: list[Column]) -> list[Column]:
        size = sum((F.col(f"s{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"s{i}") + PULL * above[i]) / (size + PULL) for i in range(n)]

    suffixes = (groups.where("suffix is not null").groupBy("suffix").agg(*total)
                .select("suffix", F.array(*smoothed([F.lit(p) for p in share])).alias("above")))
    level = F.coalesce("above", F.array(*map(F.lit, share)))
    hosts = (groups.where("host is not null").groupBy("suffix", "host").agg(*total)
             .join(suffixes, "suffix", "left")
             .select(F.col("suffix").alias("of"), "host",
                     F.array(*smoothed([level[i] for i in range(n)])).alias("prior")))
    # How often texts of each language carry a declaration; 0.5 stands for those not seen.
    declared = groups.where("declared is not null").groupBy("declared").agg(*total).select(
        "declared", F.array(*[(F.col(f"s{i}") + 0.5) / overall[i] for i in range(n)]).alias("said"))
    joined = (rows.join(declared, "declared", "left").join(suffixes, "suffix", "left")
              .join(hosts.withColumnRenamed("host", "at"),
                    (F.col("host") == F.col("at")) & F.col("suffix").eqNullSafe(F.col("of")),
                    "left"))
    prior = F.coalesce("prior", level)
    said = F.coalesce("said", F.array(*[F.lit(1.0)] * n))
    fused = _posterior([F.col("evidence")[i] + F.log(prior[i]) + F.log(said[i])
                        for i in range(n)])
    best = F.array_max(F.arrays_zip(fused.alias("p"), F.array(*map(F.lit, langs)).alias("lang")))
    return joined.withColumn("best", best).select(
        "own.*", F.col("best.lang").alias("language"), F.col("best.p").alias("probability"))

"""Quality of documents by hierarchical empirical Bayes.

A logistic classifier over simple text statistics, fitted on all labelled documents,
gives each document's own evidence. Where a document comes from is evidence too: the
share of good documents on its host, and within the host on its path. Both shares
are posterior means under beta priors: the path's is centred on its host, the
host's on the whole corpus. How strongly they pull is itself estimated from how much
the groups differ, so sparse sites stay near the global share.

Sites are only aggregated and joined, so there may be any number of them, and a host
with a third of all documents is summed inside each task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import ROW_HASH, row_hash, stored, utf8

PRIOR_WEIGHT = 0.25    # of the sites' log-odds against the text's; sites hold mixed documents
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_PLAIN = _LETTERS + b"0123456789 \t\n\r\f\v.,;:'-"
_SIZE = 16


def statistics(text: bytes) -> list[float]:
    """Shares that tell prose from shouting, symbol noise and repetition, and their roots.

    The roots let a linear classifier tell small shares from none.
    """
    words, size = text.split(), max(len(text), 1)
    n = max(len(words), 1)
    letters = max(size - len(text.translate(None, _LETTERS)), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    common = Counter(words).most_common(1)
    shares = [
        (len(text) - len(text.translate(None, _UPPER))) / letters,
        len(text.translate(None, _PLAIN)) / size,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n ** 0.8,
        common[0][1] / n if common else 0.0,
        1 - len(set(lines)) / max(len(lines), 1),
        min(len(text) / n / 20, 1.0),
        1 / n,
    ]
    return shares + [share ** 0.5 for share in shares]


def _row(id_col: str, text_col: str, site: Sequence[str]) -> Column:
    """What tells a row from others of its id: all that its quality depends on."""
    return row_hash(*map(F.col, (id_col, text_col, *site)))


def text_statistics(docs: DataFrame, id_col: str, text_col: str,
                    site: Sequence[str]) -> DataFrame:
    """``doc_id, row, host, path, x``: what the later steps need of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(text) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "row", "host", "path"]).columns,
                 pa.array(x, pa.list_(pa.float64()))], ["doc_id", "row", "host", "path", "x"])

    host, path = site
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       _row(id_col, text_col, site).alias("row"),
                       F.col(host).cast("string").alias("host"),
                       F.col(path).cast("string").alias("path"))
    return rows.fillna("", ["host", "path"]).mapInArrow(
        run, f"doc_id long, row {ROW_HASH}, host string, path string, x array<double>")


def _step(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What some documents add to a step of Newton's method: gradient, curvature, number."""
    x = np.column_stack([x, np.ones(len(x))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return np.concatenate([x.T @ (good - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel(), [len(x)]])


def _newton(size: int, step: Callable[[np.ndarray], np.ndarray], ridge: float = 1e-5) -> np.ndarray:
    """Weights of a ridge logistic regression; ``step`` sums ``_step`` over all documents."""
    weights = np.zeros(size + 1)
    for _ in range(50):
        gradient, slope, (n,) = np.split(step(weights), [size + 1, (size + 1) * (size + 2)])
        slope = slope.reshape(size + 1, -1) + ridge * max(n, 1) * np.eye(size + 1)
        change = np.linalg.solve(slope, gradient - ridge * n * np.append(weights[:-1], 0))
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the intercept last."""
    return _newton(x.shape[1], lambda weights: _step(x, good, weights))


def _classifier(stats: DataFrame, labels: DataFrame, label_col: str) -> tuple[np.ndarray, float]:
    """Weights fitted on all labelled documents, and the share of good ones among them.

    The documents stay in their tasks; only the sums of each step leave them.
    """
    named = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(
        F.min(label_col).cast("double").alias("good"))
    known = stored(stats.join(named, "doc_id").select("x", "good"), "quality")
    least, most, share = known.agg(F.min("good"), F.max("good"), F.avg("good")).first()
    if least == most:
        return np.zeros(_SIZE + 1), 0.5

    def step(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(_step(batch.column("x").flatten().to_numpy().reshape(-1, _SIZE),
                              batch.column("good").to_numpy(), weights)
                        for batch in batches if batch.num_rows)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

        return np.sum([row.total for row in known.mapInArrow(add, "total array<double>").collect()], axis=0)

    return _newton(_SIZE, step), share


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _pull(groups: DataFrame) -> float:
    """Prior strength by moments: how many documents a group's prior mean counts for.

    ``groups`` has ``n``, the group's share ``p`` and the mean ``m`` it is drawn from.
    """
    k, n, squares, spread, noise = groups.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("n") * (F.col("p") - F.col("m")) ** 2),
        F.avg(F.col("m") * (1 - F.col("m")))).first()
    if not k or k < 2 or n == squares / n:
        return 1.0
    between = (spread - (k - 1) * noise) / (n - squares / n)
    return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 1e4))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          site: Sequence[str] = ("source", "lang"), label_col: str = "quality") -> DataFrame:
    """``doc_id, row, text_score, host_prior, path_prior, quality`` of every row.

    ``quality`` is the posterior probability that the document is good. ``site`` names
    the columns of its host and of the path within it; nulls form a site of their
    own, null text counts as empty. ``row`` tells rows of one id apart. Without labels of both kinds the texts say
    nothing and every document gets 0.5.
    """
    stats = stored(text_statistics(docs, id_col, text_col, site), "quality")
    weights, share = _classifier(stats, labels, label_col)
    margin = sum((F.col("x")[i] * F.lit(float(w)) for i, w in enumerate(weights[:-1])),
                 F.lit(float(weights[-1])))
    scored = stats.withColumn("p", 1 / (1 + F.exp(-margin))).drop("x")
    paths = stored(scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("p")), "quality")
    whole = paths.agg(F.sum(F.col("n") * F.col("p")) / F.sum("n")).first()[0] or share
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"),
                                      (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("p"))
    hosts = hosts.withColumn("m", F.lit(float(whole)))
    pull = _pull(hosts)
    hosts = hosts.select("host", ((F.col("n") * F.col("p") + pull * F.col("m"))
                                  / (F.col("n") + pull)).alias("host_prior"))
    paths = paths.join(hosts, "host")
    pull = _pull(paths.withColumn("m", F.col("host_prior")))
    paths = paths.select("host", "path", "host_prior", (
        (F.col("n") * F.col("p") + pull * F.col("host_prior")) / (F.col("n") + pull))
        .alias("path_prior"))
    fused = _logit(F.col("p")) + PRIOR_WEIGHT * (_logit(F.col("path_prior"))
                                                 - _logit(F.lit(float(whole))))
    return scored.join(paths, ["host", "path"]).select(
        "doc_id", "row", F.col("p").alias("text_score"), "host_prior", "path_prior",
        (1 / (1 + F.exp(-fused))).alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id",
              text_col: str = "text", site: Sequence[str] = ("source", "lang"),
              **options) -> DataFrame:
    """``docs`` without the rows whose quality is below ``least``, whatever their ids."""
    bad = (score(docs, labels, id_col, text_col, site, **options).where(F.col("quality") < least)
           .select(F.col("row").alias("__row")).distinct())
    return (docs.withColumn("__row", _row(id_col, text_col, site)).join(bad, "__row", "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

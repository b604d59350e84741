"""Jobs over a folder of tables: each applies one operator to the whole of its table.

They return compact digests (hashes, positions, counts) of what the operators
produce, so that a run's results can be compared without moving the texts.
``TOKENIZER_DIR`` names the folder with the vocabulary files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlight.llm import (bpe, exact_dedup, language, licences, ngrams, packing, periodic,
                           prefix_trie, private_data, quality, simhash, warc)
from castlight.llm.corpus import read_table, utf8


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in training sequences of 2048 tokens: where each piece went and its checksum."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), _vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = _vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe.load(path)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                size, of_ids, of_text = 0, sha256(), sha256()

                def emitted():
                    nonlocal size
                    for block in codec.encode(text or ""):
                        size += len(block) // 4
                        of_ids.update(block)
                        yield block

                for part in codec.decode(emitted()):
                    of_text.update(part.encode())
                rows.append((size, of_ids.hexdigest(), of_text.hexdigest()))
            sizes, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id it is linked to by near copies."""
    groups = simhash.near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy that stays, the size of its group and the text's digest."""
    groups = exact_dedup.copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its site; ``kept`` if likely."""
    scored = quality.score(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels"))
    return scored.drop("row").withColumn("kept", F.col("quality") >= 0.5)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page; ``page_id`` or ``doc_id`` is null.

    Documents have their source as host. Pages add the language their markup declares
    and the suffix of their address.
    """
    docs = read_table(spark, tables_dir, "documents")
    pages = read_table(spark, tables_dir, "pages")
    host = F.lower(F.parse_url("url", F.lit("HOST")))
    lang = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1))
    null = F.lit(None).cast("string")
    texts = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.lit(False).alias("markup"),
        null.alias("declared"), null.alias("suffix"), F.col("source").alias("host"))
    texts = texts.unionByName(pages.select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", F.col("html").alias("text"),
        F.lit(True).alias("markup"), F.nullif(lang, F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host")))
    return language.identify(texts, language.train(docs))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability under a model of nine tenths of the documents.

    A checksum of the id holds a tenth of them out of training.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                          F.lit(False))
    model = ngrams.train(docs.where(~held_out))
    return ngrams.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document: where they stand, their labels and strictness."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column(1)):
                found = licences.scan(text)
                at = [word for word, _ in found.places]
                standing = {label for _, label in found.places}
                rows.append((found.n_words, len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(standing)), ",".join(sorted(found.labels)),
                             found.strictness))
            columns = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                 "labels", "score"])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long,"
                                " last_word long, base_labels string, labels string, score double")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind and all positions."""
    found = private_data.personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each of ``docs``: the most repetitive one and digests of all.

    ``collapsed_sha256`` is that of the text with one period left of each run.
    """
    found = periodic.collapse_runs(docs)

    def better(best: Column, run: Column) -> Column:  # the first of equals stays
        return F.when(run["length"] * best["period"] > best["length"] * run["period"],
                      run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat_ws(
        ",", *(r[name].cast("string") for name in ("start", "length", "period"))))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), better)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written as archives, read back and listed in one capture index."""
    index = warc.capture_index(*warc.write_archives(read_table(spark, tables_dir, "pages")))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "part", "place")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of how conversations begin, and what storing each beginning once would save."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnsRenamed(
        {"saved": "saved_tokens", "ends": "ends_sha256"})

"""Preparing the documents table for training: five stages, each on what the last one kept.

A stage takes the session, the documents so far and the folder of tables, and returns
documents with the same columns. The last one returns the packed training sequences.
``run`` writes each stage's result to the shared folder, so a lost executor or a failed
stage never costs more than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from castlight.llm import exact_dedup, packing, private_data, quality, simhash
from castlight.llm.corpus import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that are likely junk, judged by text and site."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by three bits or fewer."""
    return simhash.drop_near_copies(docs, shingle=3, limit=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return private_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, related documents side by side."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs

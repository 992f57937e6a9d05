"""Prepares the ``documents`` table for training: five filters and encoders, one after another.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``run`` writes each stage's rows as Parquet to the shared folder and reads them for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import bpe, decontaminate, hash_index, language_id, simhash
from vulnlake.llm.common import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that aren't in any of the corpus's languages."""
    return language_id.drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return hash_index.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents that are left: ``doc_id, source, lang, token_ids, n_tokens, decoded``."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ("source", "lang"))
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Prepares a training corpus from documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written to the shared checkpoint folder and read again as the next stage's
documents. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import byte_bpe, decontamination, language_id, near_duplicates, secret_scan
from roadlens.llm.storage import stored
from roadlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language at all."""
    return language_id.with_known_language(docs, language_id.learn_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its word shingles."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets, hidden ones included, and correct the text lengths."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return byte_bpe.encode_and_decode(docs).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

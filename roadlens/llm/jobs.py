"""Jobs over the text tables: each takes a session and the folder holding the
tables (``<tables_dir>/<table>.parquet``) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    byte_bpe,
    decontamination,
    embedding_duplicates,
    language_id,
    language_model,
    near_duplicates,
    repeated_passages,
    secret_scan,
    token_counts,
    url_filter,
    whitening,
)
from roadlens.sources.tables import read_table


def redacted_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after personal data is replaced."""
    return token_counts.build_and_redact(read_table(spark, tables_dir, "documents")).drop("edited_text")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those in plain sight,
    and the spans of all, hidden ones included."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents is kept
    out of the training, so that accuracy can be measured on it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.is_held_out()
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return language_id.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of embeddings with a cosine of at least 0.9, whatever their labels."""
    return embedding_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages seen earlier are cut out."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's url is let into the corpus."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of the corpus. A seventh of the
    documents is kept out of the counts, so that the model can be judged by it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score(docs, language_model.learn(docs.filter(~held_out))).withColumn("held_out", held_out)

"""Queries that apply the corpus operators, with production settings, to the tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BpeTokenizer, encode_and_decode
from tillhouse.llm.embeddings import find_near_duplicate_vectors
from tillhouse.llm.language import fit_language_models, identify_languages
from tillhouse.llm.lines import drop_duplicate_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillhouse.llm.quality import fit_reference_distributions, score_quality
from tillhouse.llm.training_order import read_training_order, write_training_order
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    ListRule,
    filter_urls,
    mine_rules,
    assign_weak_labels,
)
from tillhouse.runtime import scratch_folder, repartition_if_few_splits
from tillhouse.sources.dataset import table_path

# Curated allowlist and blocklist rules for domains and paths.
URL_LIST_RULES = (
    ListRule(BLOCK, "net", "/"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that label a page as blocked when no list rule matches it.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning for parallelism if it has too few input splits."""
    return repartition_if_few_splits(
        _read_table(spark, data_dir, "documents"), "doc_id"
    )


def training_sequences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to ``folder`` as shuffled token shards, then read back and return all sequences."""
    folder = folder or scratch_folder(spark, "training-order")
    write_training_order(
        read_documents(spark, data_dir), folder, BpeTokenizer.from_ranks()
    )
    return read_training_order(spark, folder)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their five-word shingles, and flag the one to keep per group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from the nearest language and pass/fail flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(
        docs.select("doc_id", "text"), fit_reference_distributions(docs)
    ).drop("text")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ID, token count, digests of its token IDs and decoded bytes, and ``token_ids``."""
    return encode_and_decode(
        docs.select("doc_id", "text"), BpeTokenizer.from_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    return with_token_digests(read_documents(spark, data_dir)).drop("token_ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of at least 0.95, its group, and whether it is kept."""
    return find_near_duplicate_vectors(_read_table(spark, data_dir, "embeddings"), 0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), fit_language_models(docs.filter("NOT held_out"))
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from the pages' weak labels."""
    pages = _read_table(spark, data_dir, "pages")
    return filter_urls(
        pages,
        URL_LIST_RULES,
        mine_rules(assign_weak_labels(pages, URL_LIST_RULES, BLOCKED_HOST_WORDS)),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for a near-uniform mix of sources, each with its epoch and its position in the mix."""
    return mix_sources(_read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that match an earlier line exactly or differ from it by one character."""
    return drop_duplicate_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

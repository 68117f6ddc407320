"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's DataFrame and the dataset directory. All stages except
the last preserve the input columns, including any extra ones, and every stage accepts an empty DataFrame.
Rows with the same ``doc_id`` and text are treated as one document and are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.lines import drop_duplicate_lines
from tillhouse.llm.mixing import resample_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import read_documents, with_token_digests
from tillhouse.llm.tables import quoted_column_names, checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality rules. Null, empty and very short texts are dropped."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence and recompute ``n_chars``. Drop documents left blank by deduplication."""
    deduped_df = drop_duplicate_lines(
        docs.select(
            "doc_id",
            "text",
            F.struct(*quoted_column_names(docs.drop("text"))).alias("rest"),
        )
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    ).select("text", "rest.*")
    return retained_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *quoted_column_names(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group sharing 80% of its five-word shingles. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Texts without words are dropped."""
    return resample_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text. Null text yields no tokens."""
    return with_token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

"""Temperature-based source sampling, implemented by shuffling blocks under a token budget.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 gives proportional
sampling and 0 gives uniform sampling; bisection finds the exponent that meets a target. Each source is
hash-partitioned into blocks of documents, which are reshuffled every epoch until its token budget is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.offsets import hash_range_bucket, exclusive_prefix_sum, with_offsets
from tillhouse.llm.tables import (
    hint_shuffle_hash,
    unique_column_name,
    checkpoint_to_parquet,
)
from tillhouse.operators.lookup import lookup_join

BISECTION_STEPS = 50
# Target number of an epoch's blocks sorted by a single task.
BLOCKS_PER_TASK = 100_000
SAMPLE_COLUMNS = ("n_tokens", "epoch", "position", "weight")


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that control how uniform the source mixture is.

    The mixture is flattened until its entropy is ``target_entropy`` times that of a uniform distribution, or
    until a source would exceed ``max_epochs``, whichever comes first. ``budget`` is the number of tokens to
    sample and defaults to the corpus size. ``seed`` determines block assignment and shuffle order.
    """

    target_entropy: float = 0.998
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or min(self.max_epochs, self.block_tokens) <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "The target entropy is a fraction from 0 to 1, and limits and sizes must be positive"
            )


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the sampling exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts * sizes**exponent).sum()

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(source_counts * weights * np.log(weights)).sum()
            < config.target_entropy * math.log(source_counts.sum()) - 1e-12
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= config.max_epochs * (1 + 1e-12)

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"No mix draws {budget} tokens within {config.max_epochs} epochs"
        )
    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def plan_source_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the ``size`` (sum of ``n_tokens``), sampling ``weight`` and token ``budget`` of each ``source``.

    Only distinct sizes are collected to the driver. For t tokens there are fewer than sqrt(2 t) of them.
    """
    totals = checkpoint_to_parquet(
        doc_sizes.groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
        .filter("size > 0"),
        "sources",
    )
    size_histogram = sorted(map(tuple, totals.groupBy("size").count().collect()))
    budget = (
        sum(size * count for size, count in size_histogram)
        if config.budget is None
        else config.budget
    )
    sizes, source_counts = np.array(size_histogram, np.float64).reshape(-1, 2).T
    exponent = (
        choose_exponent(sizes, source_counts, budget, config) if size_histogram else 1.0
    )
    weight = F.try_divide(
        F.pow("size", exponent), F.lit(float((source_counts * sizes**exponent).sum()))
    )
    source_budget = F.least(
        F.round(weight * budget), F.floor(F.col("size") * float(config.max_epochs))
    )
    return totals.withColumns(
        {"weight": weight, "budget": source_budget.cast("bigint")}
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sample, with its ``n_tokens``, ``epoch``, ``position`` and the ``weight`` of its ``source``.

    ``position`` runs from 0 to 1 within each source, so any contiguous range in that order follows the target
    weights. Each source is within half a document of its budget, and its documents' sample counts differ by
    at most one. ``tokens`` gives a row's token count and defaults to the word count of ``text``.

    A null source is treated as a separate source. Rows without tokens, such as null and empty texts, are never
    sampled. Rows with the same source and ``doc_id`` (including null) count as one document and are sampled
    together. Existing columns with the added names are overwritten. Empty input returns no rows.
    """
    sample_col = unique_column_name(docs)
    sampled = _join_sample_plan(docs, config, tokens, sample_col)
    return sampled.withColumns(
        {name: F.col(sample_col)[name] for name in SAMPLE_COLUMNS}
    ).drop(sample_col)


def resample_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the same sample as ``mix_sources``, including repeats, without adding or changing any columns."""
    sample_col = unique_column_name(docs)
    return _join_sample_plan(docs, config, tokens, sample_col).drop(sample_col)


def _join_sample_plan(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None, sample_col: str
) -> DataFrame:
    """Join documents to a sample plan built from only ids and sizes, so texts are shuffled just once, by id."""
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    row_sizes = docs.select(
        "doc_id",
        "source",
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
    )
    doc_sizes = checkpoint_to_parquet(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens")),
        "sizes",
    )
    # Wrap the join key in a struct to make the joins null-safe.
    samples = _plan_samples(
        doc_sizes.filter("n_tokens > 0").withColumn("source", F.struct("source")),
        config,
    )
    samples = samples.select(
        F.struct(
            F.struct("doc_id", "source.source").alias("document"), *SAMPLE_COLUMNS
        ).alias(sample_col)
    )
    return docs.join(
        hint_shuffle_hash(checkpoint_to_parquet(samples, "draws")),
        F.struct("doc_id", "source") == F.col(sample_col)["document"],
    )


def _plan_samples(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    seed = F.lit(config.seed)
    source_budgets = plan_source_budgets(doc_sizes, config).withColumn(
        "blocks", F.ceil(F.col("size") / config.block_tokens)
    )
    doc_hash = F.xxhash64(seed, "doc_id")
    block_assignments = lookup_join(
        doc_sizes, source_budgets.select("source", "blocks"), "source"
    ).withColumn("block", F.pmod(doc_hash, F.col("blocks")))
    offset_in_block = exclusive_prefix_sum(
        F.col("n_tokens"), ["source", "block"], [doc_hash, "doc_id"]
    )
    block_docs = checkpoint_to_parquet(
        block_assignments.select(
            "doc_id", "source", "block", "n_tokens", offset_in_block.alias("nearby")
        ),
        "blocks",
    )

    blocks = block_docs.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_size")
    )
    epoch_blocks = lookup_join(blocks, source_budgets.filter("budget > 0"), "source")
    epoch_blocks = epoch_blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("int((budget - 1) DIV size)")))
    )
    sort_key = F.xxhash64(seed, "source", "epoch", "block")
    epoch_blocks = epoch_blocks.withColumn(
        "bucket", hash_range_bucket(sort_key, F.ceil(F.col("blocks") / BLOCKS_PER_TASK))
    )
    epoch_blocks = with_offsets(
        epoch_blocks,
        ["source", "epoch"],
        [sort_key, "block"],
        {"start": F.col("block_size")},
    )

    # A document is sampled if its midpoint falls within the token budget.
    midpoint = F.expr("epoch * size + start + nearby + n_tokens / 2")
    sampled = block_docs.join(epoch_blocks, ["source", "block"]).filter(
        midpoint < F.col("budget")
    )
    return sampled.withColumn("position", midpoint / F.col("budget"))

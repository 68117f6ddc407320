"""Tests that the mixing exponent reaches the target entropy and that sampling meets the token budgets."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_sources,
    resample_sources,
)

SIZES = np.array([10.0, 100.0, 10_000.0])
SOURCES = np.array([3.0, 1.0, 1.0])
TOTAL_TOKENS = 10_130
SKEWED_ROWS = [
    (doc_id, "word " * (5 + doc_id % 11), "aa", source)
    for doc_id, source in enumerate(["web"] * 1500 + ["books"] * 300 + [None] * 100)
]
MIXTURE = MixtureConfig(target_entropy=0.95, max_epochs=8, block_tokens=100)


def compute_source_weights(exponent):
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def normalized_entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


@pytest.fixture(scope="module")
def drawn(spark):
    return mix_sources(documents(spark, SKEWED_ROWS), MIXTURE).collect()


def test_bisection_reaches_target_entropy_or_stops_at_max_epochs():
    uncapped_weights = compute_source_weights(
        choose_exponent(
            SIZES, SOURCES, TOTAL_TOKENS, MixtureConfig(0.8, max_epochs=1000)
        )
    )
    assert normalized_entropy(uncapped_weights) == pytest.approx(0.8)
    capped_weights = compute_source_weights(
        choose_exponent(SIZES, SOURCES, TOTAL_TOKENS, MixtureConfig(0.8, max_epochs=4))
    )
    assert normalized_entropy(capped_weights) < 0.8 and capped_weights[
        0
    ] * TOTAL_TOKENS / SIZES[0] == pytest.approx(4)


def test_exponent_is_one_when_target_already_met_and_infeasible_budget_raises():
    assert choose_exponent(SIZES, SOURCES, TOTAL_TOKENS, MixtureConfig(0.01)) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, SOURCES, 5 * TOTAL_TOKENS, MixtureConfig(max_epochs=4))


def test_each_source_meets_token_budget_and_samples_documents_evenly(drawn):
    total_tokens = sum(len(text.split()) for _, text, *_ in SKEWED_ROWS)
    target_weights = {row.source: row.weight for row in drawn}
    assert normalized_entropy(target_weights.values()) == pytest.approx(0.95)
    counts_by_doc = Counter(row.doc_id for row in drawn)
    for source, weight in target_weights.items():
        assert (
            abs(
                sum(row.n_tokens for row in drawn if row.source == source)
                - weight * total_tokens
            )
            <= 15 / 2 + 1
        )
        counts = [
            counts_by_doc[doc_id]
            for doc_id, *_, doc_source in SKEWED_ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1
    assert len({(row.doc_id, row.epoch) for row in drawn}) == len(drawn)


def test_position_window_matches_source_weights_and_epochs_are_reshuffled(drawn):
    window_rows = [row for row in drawn if 0.4 <= row.position < 0.5]
    for source, weight in {row.source: row.weight for row in drawn}.items():
        source_tokens = sum(row.n_tokens for row in window_rows if row.source == source)
        assert source_tokens / sum(
            row.n_tokens for row in window_rows
        ) == pytest.approx(weight, abs=0.02)
    null_source_rows = sorted(
        (row.position, row.epoch, row.doc_id) for row in drawn if row.source is None
    )
    first_epoch, second_epoch = (
        [doc_id for _, row_epoch, doc_id in null_source_rows if row_epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sampling_depends_on_seed_but_not_on_partitioning(
    spark, drawn, many_partitions
):
    docs = documents(spark, SKEWED_ROWS[::-1]).repartition(5)
    expected = sort_rows((row.doc_id, row.position) for row in drawn)
    assert rows(mix_sources(docs, MIXTURE), "doc_id", "position") == expected
    assert (
        rows(
            mix_sources(docs, MixtureConfig(0.95, 8, block_tokens=100, seed=1)),
            "doc_id",
            "position",
        )
        != expected
    )


def test_handles_edge_case_and_duplicate_rows_with_two_epoch_budget(spark):
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        documents(spark, texts), "weight", "epoch", "n_tokens"
    )
    budget = 2 * sum(len(text or "") for _, text in texts)
    resampled_df = resample_sources(
        docs, MixtureConfig(budget=budget), tokens=F.col("n_chars")
    )
    assert resampled_df.columns == docs.columns and rows(resampled_df) == sort_rows(
        2 * rows(docs.filter("n_chars > 0"))
    )


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_input_without_tokens_returns_no_rows(spark, texts):
    assert (
        rows(mix_sources(with_conflicting_columns(documents(spark, texts), "weight")))
        == []
    )

"""Tests for HyperMinHash estimates and near-duplicate grouping, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.duckdb_sql import statement
from tillhouse.llm import hyperminhash
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import near_duplicate_documents


def shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with duplicates, an edit chain, shared passages, and pairs near and exactly at the threshold."""
    rng = Random(3)
    base = prose("base", 200)
    passage = prose("passage", 90)
    chain = [prose("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    numbered_words = [f"n{i}" for i in range(25)]
    texts = [
        base,
        base.upper(),
        *[base.replace(" ", "\t ")] * 60,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é a",
        "é  A",
    ]
    texts += [apply_random_edits(base, rng, rng.randint(1, 5)) for _ in range(120)]
    texts += [f"{passage} {prose(i, rng.randint(3, 25))}" for i in range(80)]
    texts += [" ".join(numbered_words[:size]) for size in (24, 21, 17)] + list(
        map(prose, range(30))
    )
    rng.shuffle(texts)
    return dict(zip(range(-50, 10**6, 7), texts))


def test_registers_store_leading_zeros_and_mantissa_of_min_hash_per_bucket():
    hashes = np.array(
        [3 << 56 | 0b0001_1010 << 48, 3 << 56 | 1 << 55, 9 << 56 | 1 << 55], np.uint64
    )
    (registers,) = hyperminhash.compute_sketches([hashes])
    assert {
        bucket: divmod(int(registers[bucket]), 1024)
        for bucket in np.flatnonzero(registers)
    } == {
        3: (3 + 1, 0b1010 << 6),
        9: (0 + 1, 0),
    }


@pytest.mark.parametrize("size", [100, 5000])
def test_expected_collisions_match_observed_mean_for_disjoint_sets(size):
    hash_sets = np.sort(
        np.random.default_rng(size).integers(0, 2**64, (300, size), np.uint64)
    )
    registers = hyperminhash.compute_sketches(list(hash_sets))
    observed = np.mean(
        [
            np.count_nonzero((left == right) & (left > 0))
            for left, right in combinations(registers, 2)
        ]
    )
    assert hyperminhash.expected_collisions(size, np.array([size]))[0] == pytest.approx(
        observed, rel=0.15
    )


@pytest.mark.parametrize("shared", [0, 1000, 1900])
def test_jaccard_estimates_are_unbiased(shared):
    estimates = []
    for hashes in np.random.default_rng(shared).integers(
        0, 2**64, (100, 4000 - shared), np.uint64
    ):
        left, right = hyperminhash.compute_sketches(
            [np.sort(hashes[:2000]), np.sort(hashes[-2000:])]
        )
        estimates.extend(
            hyperminhash.estimate_jaccard(left, 2000, right[None], np.array([2000]))[0]
        )
    assert np.mean(estimates) == pytest.approx(shared / (4000 - shared), abs=0.01)


@pytest.mark.parametrize("percent, block_shingles", [(85, 3000), (80, 1 << 20)])
def test_groups_match_brute_force_pairwise_comparison(spark, percent, block_shingles):
    texts = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations((item for item in shingle_sets.items() if item[1]), 2)
    labels = components(
        shingle_sets,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if 100 * len(x & y) >= percent * len(x | y)
        ],
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()),
        SimilarityConfig(percent / 100, 5, block_shingles),
    )
    assert rows(groups_df) == sort_rows(
        (key, len(shingle_sets[key]), labels[key], labels[key] == key) for key in texts
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose(1)
    docs = [
        *[(5, text), (8, text)] * 2,
        (7, f"{text} more"),
        (None, text),
        (9, None, None, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, docs), "kept", "component_id", "digest"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "kept") == sort_rows(
        (doc_id, "extra") for doc_id in (5, 5, None, 9, 10)
    )


def test_empty_input_produces_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_near_duplicate_query_matches_duckdb_on_sample_data(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{samples}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(statement("near_duplicate_documents")).fetchall()
    assert rows(near_duplicate_documents(spark, f"{samples}/sf0.01")) == sort_rows(
        expected
    )

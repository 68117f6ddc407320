"""Tests for quality metrics against a Python reference, and for filtering against synthetic junk and held-out labels."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_reference_distributions,
    jensen_shannon_distance,
    score_quality,
)
from tillhouse.llm.queries import document_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [
    (i, prose(i, 60 + 3 * i, lang), lang) for i, lang in enumerate([*SYLLABLES] * 30)
]


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_distributions(documents(spark, CLEAN_ROWS))


def test_jensen_shannon_distance_is_zero_when_equal_and_one_when_disjoint():
    distances = jensen_shannon_distance(
        np.array([[8, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923])


def test_reference_distributions_include_stop_words_per_language(references):
    assert [reference.lang for reference in references] == sorted(SYLLABLES)
    for reference in references:
        assert set(STOP_WORDS[reference.lang]) <= set(reference.words)
        assert (
            reference.class_shares.sum()
            == pytest.approx(1)
            == reference.word_shares.sum()
        )


def test_metrics_match_python_reference(spark, references):
    rng = Random(2)
    parts = [
        "a",
        "b",
        "A",
        "é",
        "#<",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\u00a0",
        "🙂",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(300)]
    half_repeated = " ".join([*map(str, range(25)), *"x" * 25])
    texts = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                half_repeated,
                f"{half_repeated} x",
                half_repeated[2:],
            ]
        )
    )
    scored_df = score_quality(documents(spark, texts), references)
    assert rows(scored_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in texts
    )


def test_class_and_word_histograms_reject_different_junk_types(spark, references):
    text = prose("junk", 400)
    without_common_words = " ".join(word for word in text.split() if len(word) > 5)
    # Synthetic junk: all caps, symbols, a table of numbers, and keyword stuffing.
    junk_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(map(str, range(1000, 1300))),
        without_common_words,
    ]
    scored_df = score_quality(
        documents(spark, enumerate([*junk_texts, text, prose(1, 400, "cc")])),
        references,
    )
    verdicts = rows(
        scored_df.selectExpr(
            "doc_id", "base_failed", "kept", "class_distance > 0.2", "nearest_lang"
        )
    )
    assert [row[1:4] for row in verdicts[:4]] == [
        *[(False, False, True)] * 3,
        (False, False, False),
    ]
    assert verdicts[4:] == [
        (4, False, True, False, "aa"),
        (5, False, True, False, "cc"),
    ]


def test_distances_are_skipped_below_minimum_length(spark, references):
    scored_df = score_quality(
        documents(spark, [(1, "#### #### ####")]), references, QualityRules(min_words=1)
    )
    assert rows(
        scored_df, "kept", "nearest_lang", "class_distance", "word_distance"
    ) == [(True, None, None, None)]


def test_preserves_clean_rows_when_one_third_of_corpus_is_duplicated_junk(spark):
    clean_rows = [*CLEAN_ROWS, CLEAN_ROWS[0], (None, prose("unlabelled"), None, None)]
    junk_rows = [(1000 + i, prose("junk", 300).upper()) for i in range(45)] + [
        (2000, text) for text in EDGE_CASE_TEXTS
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            documents(spark, clean_rows + junk_rows), "kept", "n_words"
        )
    )
    expected_df = with_conflicting_columns(
        documents(spark, clean_rows), "kept", "n_words"
    )
    assert filtered_df.columns == expected_df.columns and rows(filtered_df) == rows(
        expected_df
    )


def test_keeps_clean_documents_in_rarest_of_many_languages(spark):
    other_lang_rows = [(i, prose(i, 200), f"aa{i}") for i in range(300)]
    docs = documents(spark, [*other_lang_rows, (300, prose(300, 150, "bb"), "bb")])
    assert rows(drop_low_quality(docs), "doc_id") == rows(docs, "doc_id")


def test_long_repetitive_document_does_not_skew_reference_distribution(spark):
    filtered_df = drop_low_quality(
        documents(spark, [*CLEAN_ROWS, (1000, "buy this now " * 50_000)])
    )
    assert rows(filtered_df, "doc_id") == rows(documents(spark, CLEAN_ROWS), "doc_id")


@pytest.mark.parametrize("ending", ["", " offer{}"], ids=["exact", "near"])
def test_duplicated_keyword_spam_does_not_skew_common_words(spark, ending):
    # Synthetic keyword stuffing, randomly ordered to pass the base rules. It makes up most of its language's word count.
    keywords = [
        prefix + suffix
        for prefix in ("cheap", "best", "free", "top", "hot")
        for suffix in "abcdef"
    ]
    spam_text = " ".join(Random(3).choices(keywords, k=600))
    spam_rows = [(1000 + i, spam_text + ending.format(i)) for i in range(45)]
    filtered_df = drop_low_quality(documents(spark, CLEAN_ROWS + spam_rows))
    assert rows(filtered_df, "doc_id") == rows(documents(spark, CLEAN_ROWS), "doc_id")


def test_only_base_rules_apply_without_reference_distributions(spark):
    assert (
        fit_reference_distributions(documents(spark, [])) == []
        and drop_low_quality(documents(spark, [])).isEmpty()
    )
    assert rows(
        score_quality(documents(spark, [(1, prose(1).upper()), (2, "")]), []),
        "doc_id",
        "kept",
    ) == [
        (1, True),
        (2, False),
    ]


def test_quality_filter_agrees_with_held_out_labels(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    scored_df = (
        document_quality(spark, f"{samples}/sf0.01")
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    counts = Counter(rows(scored_df, "quality", "kept"))
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.1 * counts[0, False]
    )

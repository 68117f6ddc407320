"""Tests for Kneser-Ney probabilities against a reference formula and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.llm.batches import to_code_points
from tillhouse.llm.kneser_ney import (
    NUM_CODE_POINTS,
    KneserNeyModel,
    SuffixIndex,
    extract_ngrams,
)
from tillhouse.llm.language import (
    _select_top_ngrams,
    fit_language_models,
    identify_languages,
)
from tillhouse.llm.queries import document_languages


def labelled(seeds, words=40):
    return [
        (seed, prose(seed, words, lang), lang)
        for seed, lang in zip(seeds, [*SYLLABLES] * len(seeds))
    ]


def fit_trigram_model(texts):
    ngrams, ngram_ids = extract_ngrams(texts, 3)
    return KneserNeyModel(ngrams, np.bincount(ngram_ids))


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / NUM_CODE_POINTS
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_models(
        documents(spark, labelled(range(1500)) + invalid_rows), reject=0.04
    )


def test_probabilities_match_reference_formula():
    texts = ["abracadabra", "", "cadillac é"]
    counts = Counter(f"  {text}"[i : i + 3] for text in texts for i in range(len(text)))
    query_ngrams = ["abr", "aca", "  a", "zra", "abz", "zzz", "c é", "dab"]
    actual = fit_trigram_model(texts).probabilities(
        SuffixIndex(np.array([to_code_points(ngram) for ngram in query_ngrams]))
    )
    assert actual == pytest.approx(
        [reference_probability(ngram, counts) for ngram in query_ngrams], rel=1e-5
    )


@pytest.mark.parametrize("context", ["ab", "zb", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.array([to_code_points(context + char) for char in "abcdr?"])
    *seen_probs, unseen_prob = fit_trigram_model(["abracadabra"]).probabilities(
        SuffixIndex(ngrams)
    )
    assert sum(seen_probs) + unseen_prob * (
        NUM_CODE_POINTS - len(seen_probs)
    ) == pytest.approx(1)


def test_held_out_texts_are_identified_with_rejection_rate_near_target(spark, models):
    assert list(models.models) == list(sorted(models.ceilings)) == sorted(SYLLABLES)
    predictions = identify_languages(
        documents(spark, labelled(range(5000, 5600))), models
    ).collect()
    assert all(
        row.lang_pred == row.lang
        and (row.score == 0 if row.rejected else row.score > 0.9)
        for row in predictions
    )
    assert 0 < sum(row.rejected for row in predictions) < 0.12 * len(predictions)


def test_edge_case_texts_are_undetermined_or_rejected(spark, models):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None)]), "score", "lang_pred"
    )
    predictions = rows(
        identify_languages(docs, models),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
        "working0",
    )
    assert [lang for _, lang, *_ in predictions[:5]] == ["und"] * 5 and {
        row[1] for row in predictions[5:]
    } <= set(SYLLABLES)
    assert {row[2:] for row in predictions} == {(0.0, True, "extra")}


@pytest.mark.parametrize(
    "common, rare",
    [(600, 60), (30, 30), (2, 2)],
    ids=["pooled", "small_pool", "hardly_any"],
)
def test_languages_with_few_calibration_texts_reject_gibberish_and_accept_prose(
    spark, common, rare
):
    langs = ["aa"] * common + ["bb"] * rare
    training_rows = [
        (seed, prose(seed, 80, lang), lang) for seed, lang in enumerate(langs)
    ]
    fitted_models = fit_language_models(documents(spark, training_rows), reject=0.04)
    # Synthetic gibberish: the rare language's letters in sequences that never occur in that language.
    gibberish_row = (0, "zgbv hcwz bvgd czhb gvzd " * 10)
    held_out_rows = [(seed, prose(seed, 80, "bb")) for seed in range(5000, 5100)]
    predictions_df = identify_languages(
        documents(spark, [gibberish_row, *held_out_rows]), fitted_models
    )
    gibberish_prediction, *prose_predictions = rows(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    )
    assert gibberish_prediction == (0, "bb", 0.0, True) and sorted(
        fitted_models.ceilings
    ) == ["aa", "bb"]
    assert sum(rejected for *_, rejected in prose_predictions) < 0.12 * len(
        prose_predictions
    )


def test_ties_break_alphabetically_and_model_size_limits_are_enforced(spark):
    docs = documents(
        spark, [(1, prose(1), "yy"), (1, prose(1), "xx"), (2, "rare", "zz")]
    )
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_models(docs, max_grams=100, max_languages=2)
    pruned_models = fit_language_models(
        docs.filter("lang <> 'zz'"), max_grams=100, max_languages=2
    )
    assert [
        len(model.orders[-1][0].keys) for model in pruned_models.models.values()
    ] == [50, 50]
    predictions = rows(
        identify_languages(docs, pruned_models),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )
    assert predictions == [
        (1, "xx", 0.5, False),
        (1, "xx", 0.5, False),
        (2, "xx", 0.0, True),
    ]


def test_pruning_preserves_smoothing_and_probability_mass(spark):
    texts = [prose(seed, 40) for seed in range(8)]
    docs = documents(spark, [*enumerate(texts), (99, "rare", "zz")])
    pruned_model = fit_language_models(docs, order=3, max_grams=40).models["aa"]
    full_model = fit_trigram_model([text.lower() for text in texts])
    for (pruned_table, _), (full_table, _) in zip(
        pruned_model.orders, full_model.orders, strict=True
    ):
        assert pruned_table.values == pytest.approx(
            full_table.get(pruned_table.keys, 0)
        )
    assert len(pruned_model.orders[-1][0].keys) == 40 - len("rare")

    characters = sorted(set("".join(texts).lower()))
    for context in ("ka", "a ", "zz"):
        ngrams = np.array(
            [to_code_points(context + char) for char in [*characters, "?"]]
        )
        *seen_probs, unseen_prob = pruned_model.probabilities(SuffixIndex(ngrams))
        assert sum(seen_probs) + unseen_prob * (
            NUM_CODE_POINTS - len(seen_probs)
        ) == pytest.approx(1)


@pytest.mark.parametrize("quota", [1, 4, 6, 12, 50])
def test_top_ngrams_match_full_sort(spark, quota):
    varied_counts = [("xx", f"g{i:02}", 1 + i % 3) for i in range(12)]
    tied_counts = [("yy", f"g{i:02}", 7) for i in range(5)]
    counts_df = spark.createDataFrame(
        varied_counts + tied_counts, "lang string, gram string, seen long"
    )
    expected = [
        row
        for lang_rows in (varied_counts, tied_counts)
        for row in sorted(lang_rows, key=lambda row: (-row[2], row[1]))[:quota]
    ]
    assert rows(_select_top_ngrams(counts_df, quota)) == sort_rows(expected)


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = fit_language_models(documents(spark, []))
    assert rows(
        identify_languages(documents(spark, [(1, "text")]), empty_models), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), empty_models).isEmpty()


def test_held_out_sample_documents_are_identified(spark, samples):
    ground_truth_df = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    held_out_df = document_languages(spark, f"{samples}/sf0.01").filter("held_out")
    predictions = rows(held_out_df.join(ground_truth_df, "doc_id"), "lang", "lang_pred")
    assert (
        len(predictions) > 200
        and np.mean([lang == predicted for lang, predicted in predictions]) > 0.98
    )

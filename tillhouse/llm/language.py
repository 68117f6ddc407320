"""Language identification with one Kneser-Ney character model per language.

Spark counts the n-grams of all labelled texts. Each text is assigned the language whose model gives the lowest
per-character cross-entropy. A 10% holdout of the labelled texts is first used to calibrate the confidence
scores and the per-language cross-entropy thresholds above which a text is rejected as out of distribution.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_list_array,
    share,
    iter_slices,
    sanitized_text,
    with_arrow_columns,
)
from tillhouse.llm.kneser_ney import (
    KneserNeyModel,
    PrunedNgrams,
    SuffixIndex,
    extract_ngrams,
)
from tillhouse.llm.tables import checkpoint_to_parquet

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10
# Candidate scaling factors for the softmax that converts cross-entropy differences into probabilities.
INVERSE_TEMPERATURES = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
SLICE_BYTES = 1 << 20
# N-gram counts excluding the holdout set ("fitted") and over all texts ("seen").
_COUNT_COLUMNS = ("fitted", "seen")


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, sorted by language name, and their calibration parameters."""

    order: int
    models: dict[str, KneserNeyModel]
    sharpness: float = 1.0
    ceilings: dict[str, float] = field(default_factory=dict)

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Return each text's bits per character, with one column per language. Empty texts score 0."""
        strings = _lowercase_texts(texts)
        lengths = np.array([len(text) for text in strings])
        entropies = np.zeros((len(strings), len(self.models)))
        if len(non_empty := np.flatnonzero(lengths)):
            ngrams, codes = extract_ngrams(strings, self.order)
            suffixes = SuffixIndex(ngrams)
            starts = (np.cumsum(lengths) - lengths)[non_empty]
            for column, model in enumerate(self.models.values()):
                surprisal = -np.log2(model.probabilities(suffixes))
                entropies[non_empty, column] = (
                    np.add.reduceat(surprisal.take(codes), starts) / lengths[non_empty]
                )
        return entropies


def fit_language_models(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    max_grams: int = 2_000_000,
    max_languages: int | None = None,
    reject: float = 0.005,
) -> LanguageModels:
    """Fit models on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. One model is fitted per language, and ``ValueError`` is raised if ``max_languages``
    is set and exceeded. The models share a budget of ``max_grams`` n-grams per order, with quota unused by small
    languages redistributed to the others. A language over its quota keeps its most frequent n-grams, breaking ties
    by value. Smoothing always uses the unpruned counts, and the probability mass of pruned n-grams backs off
    to the next shorter context.

    A language's rejection threshold is the ``1 - reject`` quantile of its holdout cross-entropies. With too few
    holdout texts, it is their median plus a margin pooled over all languages. If the language has none, or the
    pooled sample is also too small, the threshold is at least the language's context-free character entropy.
    """
    is_holdout = F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0
    texts = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = texts.select(
        F.col("lang").cast("string"),
        is_holdout.alias("held_back"),
        sanitized_text().alias("text"),
    )

    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram binary, seen long, fitted long",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("seen").alias("seen"), F.sum("fitted").alias("fitted")
    )
    counts = checkpoint_to_parquet(counts, "grams")
    vocab_sizes = dict(counts.groupBy("lang").count().collect())
    if max_languages is not None and len(vocab_sizes) > max_languages:
        raise ValueError(
            f"The texts have {len(vocab_sizes)} languages, but max_languages is {max_languages}"
        )
    if not vocab_sizes:
        return LanguageModels(order, {})

    if sum(vocab_sizes.values()) <= max_grams:
        counts_table = counts.toArrow()
        calibration_models, final_models = (
            _build_models(counts_table, sorted(vocab_sizes), column, order)
            for column in _COUNT_COLUMNS
        )
    else:
        calibration_models, final_models = _build_pruned_models(
            counts, order, max_grams
        )
    inverse_temperature, histograms = _calibrate(
        texts.filter("held_back"), LanguageModels(order, calibration_models)
    )
    return LanguageModels(
        order,
        final_models,
        inverse_temperature,
        (
            _compute_rejection_thresholds(histograms, final_models, reject)
            if reject
            else {}
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on each row's full ``text``.

    ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its calibrated probability.
    ``rejected`` flags texts above that language's rejection threshold; they keep the prediction but score 0. Texts
    that are null or have no letters are labelled ``und`` and rejected with a null cross-entropy, as are all texts if
    no model was fitted. Does not shuffle, preserves duplicate rows and overwrites columns with the same names.
    """
    shared_models = share(docs.sparkSession, models)
    input_text = F.when(F.col("text").rlike(r"\p{L}"), sanitized_text()).otherwise("")
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_arrow_columns(
        docs,
        input_text,
        schema,
        lambda texts: _predict(texts, shared_models.value),
        SLICE_BYTES,
    )


def _predict(texts: pa.Array, language_models: LanguageModels) -> list:
    if not language_models.models:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
    lengths = pc.utf8_length(texts).to_numpy()
    entropies = language_models.cross_entropies(texts)
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    odds = np.exp(
        language_models.sharpness
        * np.sqrt(lengths)[:, None]
        * (min_entropy[:, None] - entropies)
    )
    thresholds = np.array(
        [language_models.ceilings.get(lang, np.inf) for lang in language_models.models]
    )
    rejected = (lengths == 0) | (min_entropy > thresholds[best_idx])
    labels = pa.array([*language_models.models, UNDETERMINED]).take(
        np.where(lengths > 0, best_idx, len(language_models.models))
    )
    return [
        labels,
        np.where(rejected, 0.0, 1 / odds.sum(axis=1)),
        pa.array(min_entropy, mask=lengths == 0),
        rejected,
    ]


def _lowercase_texts(texts: pa.Array) -> list[str]:
    return pc.utf8_lower(texts).to_pylist()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per batch and language, both including (``seen``) and excluding (``fitted``) the holdout set."""
    for batch in batches:
        for lang in batch["lang"].unique():
            partial_counts = []
            for is_holdout in (False, True):
                mask = pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["held_back"], is_holdout),
                )
                for text_slice in iter_slices(batch["text"].filter(mask), SLICE_BYTES):
                    ngrams, codes = extract_ngrams(_lowercase_texts(text_slice), order)
                    ngram_bytes = pa.Array.from_buffers(
                        pa.binary(4 * order), len(ngrams), [None, pa.py_buffer(ngrams)]
                    )
                    total_counts = np.bincount(codes)
                    partial_counts.append(
                        pa.table(
                            {
                                "gram": ngram_bytes,
                                "seen": total_counts,
                                "fitted": total_counts * (not is_holdout),
                            }
                        )
                    )
            grouped = pa.concat_tables(partial_counts).group_by(
                "gram", use_threads=False
            )
            ngram_bytes, total_counts, train_counts = grouped.aggregate(
                [("seen", "sum"), ("fitted", "sum")]
            ).columns
            columns = {
                "lang": pa.repeat(lang, len(total_counts)),
                "gram": ngram_bytes.cast(pa.binary()),
            }
            yield from pa.table(
                columns | {"seen": total_counts, "fitted": train_counts}
            ).to_batches()


def _select_top_ngrams(counts: DataFrame, quota: int) -> DataFrame:
    """Return the ``quota`` most frequent n-grams per language. Only those tied at the cutoff are sorted."""
    lang_window = Window.partitionBy("lang")
    num_more_frequent = F.sum("count").over(
        lang_window.orderBy(F.desc("seen"))
    ) - F.col("count")
    histogram = (
        counts.groupBy("lang", "seen")
        .count()
        .withColumn("room", quota - num_more_frequent)
    )
    cutoff = F.min(
        F.struct(F.col("seen").alias("floor"), F.col("count").alias("ties"), "room")
    )
    cutoffs = (
        histogram.filter("room > 0")
        .groupBy("lang")
        .agg(cutoff.alias("lowest"))
        .select("lang", "lowest.*")
    )
    candidates = counts.join(F.broadcast(cutoffs), "lang").filter("seen >= floor")
    needs_tiebreak = F.expr("seen = floor AND ties > room")
    ranked = candidates.filter(needs_tiebreak).withColumn(
        "rank", F.row_number().over(lang_window.orderBy("gram"))
    )
    return (
        candidates.filter(~needs_tiebreak)
        .union(ranked.filter("rank <= room").drop("rank"))
        .select(*counts.columns)
    )


def _compute_ngram_quota(vocab_sizes: Collection[int], budget: int) -> int:
    """Return the per-language n-gram cap, given that languages below the cap keep all their n-grams."""
    for num_allocated, size in enumerate(sorted(vocab_sizes)):
        if size > (fair_share := budget // (len(vocab_sizes) - num_allocated)):
            return max(fair_share, 1)
        budget -= size
    return max(vocab_sizes)


def _iter_language_counts(
    counts: pa.Table, langs: list[str], column: str, order: int
) -> Iterator[tuple[str, np.ndarray, pa.Table]]:
    """Yield the language, n-grams (as code points) and rows for each language's positive counts in ``column``."""
    for lang in langs:
        if len(
            lang_counts := counts.filter(
                (pc.field("lang") == lang) & (pc.field(column) > 0)
            )
        ):
            yield lang, np.frombuffer(
                b"".join(lang_counts["gram"].to_numpy()), np.uint32
            ).reshape(-1, order), lang_counts


def _build_models(
    counts: pa.Table, langs: list[str], column: str, order: int
) -> dict[str, KneserNeyModel]:
    per_language = _iter_language_counts(counts, langs, column, order)
    return {
        lang: KneserNeyModel(ngrams, lang_counts[column].to_numpy())
        for lang, ngrams, lang_counts in per_language
    }


def _build_pruned_models(
    counts: DataFrame, order: int, max_grams: int
) -> Iterator[dict[str, KneserNeyModel]]:
    """Yield pruned models for both count columns when the counts are too large to collect.

    Spark derives each order's continuation counts from the unpruned counts of the next higher order.
    """
    levels = [_prune_ngrams(counts, order, max_grams)]
    for lower_order in range(order - 1, 0, -1):
        suffixes = counts.groupBy(
            "lang", F.substring("gram", 5, 4 * lower_order).alias("gram")
        )
        counts = checkpoint_to_parquet(
            suffixes.agg(
                *(
                    F.count_if(F.col(column) > 0).alias(column)
                    for column in _COUNT_COLUMNS
                )
            ),
            "continuations",
        )
        levels.insert(0, _prune_ngrams(counts, lower_order, max_grams))
    for column in _COUNT_COLUMNS:
        langs = set.intersection(*(set(level[column]) for level in levels))
        yield {
            lang: KneserNeyModel.pruned(level[column][lang] for level in levels)
            for lang in sorted(langs)
        }


def _prune_ngrams(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, dict[str, PrunedNgrams]]:
    """Return the top n-grams of one order, with pre-pruning statistics, keyed by count column and language."""
    count_of_counts = (
        F.count_if(F.col(column) == freq).alias(f"{column}{freq}")
        for column in _COUNT_COLUMNS
        for freq in (1, 2)
    )
    lang_stats = {
        row.lang: row
        for row in counts.groupBy("lang")
        .agg(F.count("*").alias("size"), *count_of_counts)
        .collect()
    }
    counts = counts.withColumn("context", F.substring("gram", 1, 4 * (order - 1)))
    context_totals = counts.groupBy("lang", "context").agg(
        *(F.sum(column).alias(f"{column}_total") for column in _COUNT_COLUMNS)
    )
    quota = _compute_ngram_quota([row.size for row in lang_stats.values()], max_grams)
    top_ngrams = (
        _select_top_ngrams(counts, quota)
        .join(context_totals, ["lang", "context"])
        .toArrow()
    )

    def iter_pruned_ngrams(column: str) -> Iterator[tuple[str, PrunedNgrams]]:
        for lang, ngrams, lang_counts in _iter_language_counts(
            top_ngrams, sorted(lang_stats), column, order
        ):
            num_singletons, num_doubletons = (
                lang_stats[lang][f"{column}{freq}"] for freq in (1, 2)
            )
            yield lang, PrunedNgrams(
                ngrams,
                lang_counts[column].to_numpy(),
                lang_counts[f"{column}_total"].to_numpy(),
                num_singletons,
                num_doubletons,
            )

    return {column: dict(iter_pruned_ngrams(column)) for column in _COUNT_COLUMNS}


def _calibrate(
    holdout_df: DataFrame, language_models: LanguageModels
) -> tuple[float, dict[str, Counter]]:
    """Return the inverse temperature that minimises holdout log loss, and per-language cross-entropy histograms."""
    if not language_models.models:
        return language_models.sharpness, {}
    shared_models = share(holdout_df.sparkSession, language_models)
    langs = list(language_models.models)

    def score_batch(texts: pa.Array) -> list:
        entropies = shared_models.value.cross_entropies(texts)
        return [
            to_list_array(np.full(len(texts), len(langs)), entropies.ravel()),
            pc.utf8_length(texts),
        ]

    known_lang_df = holdout_df.filter(F.col("lang").isin(langs))
    scored = with_arrow_columns(
        known_lang_df,
        F.col("text"),
        "bits array<double>, length int",
        score_batch,
        SLICE_BYTES,
    )
    scored = scored.withColumn(
        "own",
        F.get("bits", (F.array_position(F.lit(langs), F.col("lang")) - 1).cast("int")),
    )
    # Clip the exponent so that a single mislabelled text cannot dominate the loss.
    losses = (
        F.expr(
            f"sum(ln(aggregate(bits, 0D, (odds, b) -> odds + exp(least({factor} * sqrt(length) * (own - b), 10)))))"
        )
        for factor in INVERSE_TEMPERATURES
    )
    bins = scored.groupBy("lang", F.ceil(F.col("own") * 100) / 100)
    results = sorted(bins.agg(F.count("*"), F.array(*losses)).collect())
    if not results:
        return language_models.sharpness, {}
    histograms: dict[str, Counter] = defaultdict(Counter)
    for lang, entropy, count, _ in results:
        histograms[lang][entropy] = count
    total_losses = np.sum([row[3] for row in results], axis=0).round(6)
    return INVERSE_TEMPERATURES[total_losses.argmin()], histograms


def _compute_rejection_thresholds(
    histograms: dict[str, Counter], models: dict[str, KneserNeyModel], reject: float
) -> dict[str, float]:
    """Return each language's cross-entropy rejection threshold, with fallbacks for sparse holdout data."""
    medians = {
        lang: _percentile(histogram, 0.5) for lang, histogram in histograms.items()
    }
    pooled_residuals: Counter = Counter()
    for lang, histogram in histograms.items():
        pooled_residuals.update(
            {entropy - medians[lang]: count for entropy, count in histogram.items()}
        )
    margin = _percentile(pooled_residuals, 1 - reject) if pooled_residuals else 0.0

    def compute_threshold(lang: str) -> float:
        if not (histogram := histograms.get(lang)):
            return models[lang].context_free_entropy() + margin
        if histogram.total() * reject >= 1:
            return _percentile(histogram, 1 - reject)
        # Widen the margin to account for the uncertainty of a small-sample median.
        pooled_threshold = medians[lang] + margin * (1 + 1 / histogram.total()) ** 0.5
        return (
            pooled_threshold
            if pooled_residuals.total() * reject >= 1
            else max(pooled_threshold, models[lang].context_free_entropy())
        )

    return {lang: compute_threshold(lang) for lang in models}


def _percentile(histogram: Counter, quantile: float) -> float:
    """Return the given quantile of a histogram, using linear interpolation."""
    values, counts = zip(*sorted(histogram.items()))
    rank = quantile * (histogram.total() - 1)
    lower, upper = np.searchsorted(
        np.cumsum(counts), [np.floor(rank), np.ceil(rank)], side="right"
    )
    return values[lower] + (values[upper] - values[lower]) * (rank % 1)

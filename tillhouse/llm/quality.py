"""Document quality scoring based on distribution divergence.

Two reference histograms are fitted per language from the corpus: one of character classes and one of the
most frequent words. A document counts as prose if both of its histograms are close to those of some
language in Jensen-Shannon distance. Short texts are noisy samples, so each check has a minimum length and
a threshold that is widened by the divergence expected from sampling alone.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_code_points,
    to_list_array,
    iter_slices,
    sanitized_text,
    with_arrow_columns,
)
from tillhouse.llm.tables import quoted_column_names, checkpoint_to_parquet
from tillhouse.llm.words import WHITE_SPACE, WordBatch

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:!?\"'()"
CHAR_CLASSES = (
    "space",
    "symbol",
    "stop",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "other",
)
# A word counts as repeated if it is part of an n-gram of this size that occurs more than once in its text.
REPEAT_WINDOW = 3
# Longer strings are excluded from the common words, which bounds the size of a reference.
MAX_COMMON_WORD_LENGTH = 64
UNKNOWN_LANGUAGE = "und"
# Words are counted per panel (a hash bucket of texts). The median is robust to three large duplicate clusters.
PANELS = tuple(f"panel{i}" for i in range(7))


@dataclass(frozen=True)
class QualityRules:
    """Base length and repetition thresholds, plus the minimum length and maximum distance for each histogram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_class_chars: int = 100
    max_class_distance: float = 0.17
    min_histogram_words: int = 50
    max_word_distance: float = 0.35

    def base_failed(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's character class and common word frequencies. The last word bin covers all other words."""

    lang: str
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the distance, from 0 to 1, between each row of counts and a reference distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((probs + reference_probs) / 2)
            - (entropy(probs) + entropy(reference_probs)) / 2,
            0,
            1,
        )
    )


def fit_reference_distributions(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, common_words: int = 32
) -> list[ReferenceDistribution]:
    """Fit a reference distribution per ``lang`` in one pass, using every ``text`` that passes the base ``rules``.

    The fit is robust to heavily duplicated texts. MinHash assigns texts to panels, so exact duplicates and
    most near-duplicates share a panel, and a word's frequency is its median across panels. Character class
    frequencies are medians over each panel's distinct histograms, and then across panels. A null language is
    treated as a separate language. There is no minimum sample size. Ties between words are broken alphabetically.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)),
        sanitized_text(),
    )
    panel_fields = ", ".join(f"{panel} bigint" for panel in PANELS)
    schema = (
        f"lang string, word string, {panel_fields}, panel bigint, classes array<bigint>"
    )
    feature_counts = texts.toDF("lang", "text").mapInArrow(
        lambda batches: _count_batch_features(batches, rules), schema
    )
    panel_sums = [F.sum(panel).alias(panel) for panel in PANELS]
    feature_counts = checkpoint_to_parquet(
        feature_counts.groupBy("lang", "word", "panel", "classes").agg(*panel_sums),
        "tallies",
    )

    word_counts = feature_counts.where("word IS NOT NULL")
    lang_totals = word_counts.groupBy("lang").agg(*panel_sums)
    lang_totals = checkpoint_to_parquet(
        lang_totals.select("lang", F.struct(*PANELS).alias("totals")), "languages"
    )
    langs = sorted(row.lang for row in lang_totals.collect())
    eligible_words = word_counts.where(
        F.col("word").rlike(r"\p{L}") & (F.length("word") <= MAX_COMMON_WORD_LENGTH)
    )
    median_freq = _row_median(
        [F.try_divide(F.col(panel), F.col("totals")[panel]) for panel in PANELS]
    )
    word_freqs = eligible_words.join(F.broadcast(lang_totals), "lang").select(
        "lang", "word", median_freq.alias("share")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    )
    top_words: dict[str, dict[str, float]] = defaultdict(dict)
    for row in sorted(
        word_freqs.withColumn("rank", rank)
        .where(F.col("rank") <= common_words)
        .collect()
    ):
        if row.share:
            top_words[row.lang][row.word] = row.share
    permille = F.expr(
        "transform(classes, own -> 1000 * own DIV aggregate(classes, 0L, (total, one) -> total + one))"
    )
    histograms = feature_counts.where("classes IS NOT NULL")
    class_freqs = histograms.select(
        "lang", "panel", F.posexplode(permille).alias("char_class", "permille")
    )
    panel_medians = class_freqs.groupBy("lang", "char_class", "panel").agg(
        F.median("permille").alias("permille")
    )
    class_medians = {
        row[:2]: row[2]
        for row in panel_medians.groupBy("lang", "char_class")
        .agg(F.median("permille"))
        .collect()
    }

    def build_reference(lang: str) -> ReferenceDistribution:
        class_weights = (
            np.array([class_medians[lang, i] for i in range(len(CHAR_CLASSES))]) + 1e-9
        )
        word_weights = np.array(
            [*top_words[lang].values(), max(1 - sum(top_words[lang].values()), 0)]
        )
        return ReferenceDistribution(
            lang,
            class_weights / class_weights.sum(),
            tuple(top_words[lang]),
            word_weights / word_weights.sum(),
        )

    return [build_reference(lang) for lang in langs]


def _row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of the given columns, ignoring nulls."""
    non_null_count = sum(value.isNotNull().cast("int") for value in values)
    descending = F.sort_array(F.array(*values), asc=False)
    return (
        F.get(descending, F.shiftright(non_null_count - 1, 1))
        + F.get(descending, F.shiftright(non_null_count, 1))
    ) / 2


def score_quality(
    docs: DataFrame,
    references: Sequence[ReferenceDistribution],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag, computed from each row's full ``text`` alone, without a shuffle.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are counts, all 0 for a
    null or empty text. ``base_failed`` flags texts that are too short or too repetitive. ``class_distance``
    and ``word_distance`` are measured against ``nearest_lang``, with ties broken alphabetically. A distance is
    null and ignored if the text is below its minimum length or there is no reference. ``kept`` requires the base
    rules and both distance checks to pass. Duplicate rows are preserved, and columns with these names are replaced.
    """
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"
    )
    return with_arrow_columns(
        docs,
        sanitized_text(),
        schema,
        lambda texts: _score_texts(texts, references, rules),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows, unchanged, that pass ``score_quality`` against references fitted on the same corpus."""
    rows = docs.select(F.struct(*quoted_column_names(docs)).alias("row"), "text")
    return (
        score_quality(rows, fit_reference_distributions(docs, rules), rules)
        .where("kept")
        .select("row.*")
    )


def _score_texts(
    texts: pa.Array, references: Sequence[ReferenceDistribution], rules: QualityRules
) -> list:
    strings = texts.to_pylist()
    words = WordBatch(texts)
    class_counts = _count_char_classes(strings)
    n_chars = class_counts.sum(axis=1)
    n_repeated = _count_repeated_words(words, words.window_hashes(REPEAT_WINDOW))
    base_failed = rules.base_failed(words.counts, n_repeated)

    normalized_vocab = _normalize_words(words.vocabulary)
    best_ratio = np.full(len(texts), np.inf if references else 0.0)
    nearest_lang = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for reference in references:
        word_counts = _count_common_words(words, normalized_vocab, reference.words)
        class_scores = _score_histograms(
            class_counts,
            reference.class_shares,
            words,
            rules.min_class_chars,
            rules.max_class_distance,
        )
        word_scores = _score_histograms(
            word_counts,
            reference.word_shares,
            words,
            rules.min_histogram_words,
            rules.max_word_distance,
        )
        max_ratio = np.maximum(class_scores[1], word_scores[1])
        is_closer = max_ratio < best_ratio
        best_ratio[is_closer], nearest_lang[is_closer] = (
            max_ratio[is_closer],
            reference.lang,
        )
        distances[:, is_closer] = class_scores[0][is_closer], word_scores[0][is_closer]
    nearest_lang[np.isnan(distances).all(axis=0)] = None

    return [
        words.counts,
        n_chars - class_counts[:, CHAR_CLASSES.index("space")],
        class_counts[:, CHAR_CLASSES.index("symbol")],
        [_count_duplicate_lines(text) for text in strings],
        n_repeated,
        base_failed,
        ~base_failed & (best_ratio <= 1),
        nearest_lang,
        *(pa.array(distance, from_pandas=True) for distance in distances),
    ]


def _score_histograms(
    counts: np.ndarray,
    reference_probs: np.ndarray,
    words: WordBatch,
    min_length: int,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from the reference, and the ratio of that distance to its threshold.

    Characters within a word are not independent, so both histograms use the word count as the sample size.
    """
    long_enough = counts.sum(axis=1) >= max(min_length, 1)
    distances = jensen_shannon_distance(counts, reference_probs)
    sampling_divergence = (len(reference_probs) - 1) / (
        8 * np.log(2) * np.maximum(words.counts, 1)
    )
    thresholds = np.sqrt(max_distance**2 + sampling_divergence)
    return np.where(long_enough, distances, np.nan), np.where(
        long_enough, distances / thresholds, 0
    )


def _count_batch_features(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield per-panel word counts and per-text character class histograms for each batch and language."""
    for batch in batches:
        langs, texts = batch.columns
        for lang in langs.unique():
            word_counts, histograms = zip(
                *(
                    _count_text_features(chunk, rules)
                    for chunk in iter_slices(texts.filter(pc.equal(langs, lang)))
                )
            )
            by_word = pa.concat_tables(word_counts).group_by("word", use_threads=False)
            word_totals = by_word.aggregate(
                [(panel, "sum") for panel in PANELS]
            ).rename_columns(["word", *PANELS])
            features = pa.concat_tables(
                [word_totals, *histograms], promote_options="default"
            )
            yield from features.add_column(
                0, "lang", pa.repeat(lang, len(features))
            ).to_batches()


def _count_text_features(
    texts: pa.Array, rules: QualityRules
) -> tuple[pa.Table, pa.Table]:
    """Return word counts and character class histograms for the texts that pass the base rules."""
    words = WordBatch(texts)
    ngram_hashes = words.window_hashes(REPEAT_WINDOW)
    is_eligible = (words.counts > 0) & ~rules.base_failed(
        words.counts, _count_repeated_words(words, ngram_hashes)
    )
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, words.owners, ngram_hashes)
    panel_ids = (min_hashes % len(PANELS)).astype(np.int64)

    flat_indices = (panel_ids[words.owners] * len(words.vocabulary) + words.codes)[
        is_eligible[words.owners]
    ]
    counts = np.bincount(
        flat_indices, minlength=len(PANELS) * len(words.vocabulary)
    ).reshape(len(PANELS), -1)
    word_counts = pa.table(
        {"word": _normalize_words(words.vocabulary), **dict(zip(PANELS, counts))}
    ).filter(counts.any(axis=0))
    class_counts = _count_char_classes(texts.to_pylist())[is_eligible]
    histograms = to_list_array(
        np.full(len(class_counts), len(CHAR_CLASSES)), class_counts.ravel()
    )
    return word_counts, pa.table(
        {"panel": panel_ids[is_eligible], "classes": histograms}
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation."""
    return pc.utf8_lower(pc.ascii_trim(vocabulary, SENTENCE_MARKS))


def _count_common_words(
    words: WordBatch, normalized_vocab: pa.Array, common_words: Sequence[str]
) -> np.ndarray:
    n_bins = len(common_words) + 1
    bin_indices = (
        pc.index_in(normalized_vocab, pa.array(common_words, normalized_vocab.type))
        .fill_null(len(common_words))
        .to_numpy()
    )
    return np.bincount(
        words.owners * n_bins + bin_indices[words.codes],
        minlength=len(words.counts) * n_bins,
    ).reshape(-1, n_bins)


def _classify_char(char: str) -> str:
    for name, members in (("space", WHITE_SPACE), ("symbol", SYMBOLS), ("stop", ".,")):
        if char in members:
            return name
    category = unicodedata.category(char)
    if category == "Lu":
        return "upper"
    return {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}.get(
        category[0], "other"
    )


def _count_char_classes(texts: list[str]) -> np.ndarray:
    code_points = to_code_points("".join(texts))
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        CHAR_CLASSES.index(_classify_char(chr(code_point)))
        for code_point in unique_code_points
    ]
    flat_indices = np.repeat(
        np.arange(len(texts)) * len(CHAR_CLASSES), [len(text) for text in texts]
    )
    flat_indices += lookup.take(code_points)
    return np.bincount(flat_indices, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
        -1, len(CHAR_CLASSES)
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch, ngram_hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    per_text_hashes = ngram_hashes[starts] + words.owners[starts].astype(np.uint64)
    starts = starts[pd.Series(per_text_hashes).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))

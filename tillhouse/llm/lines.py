"""Exact and fuzzy line deduplication with a deletion-neighbourhood join, using only DataFrame operations.

A *variant* of a line has up to k wildcards, each marking a deleted character or a possible insertion.
Two lines are within k edits if and only if they share a variant (Bocek, Hunt and Stiller, 2007). All lines
sharing a variant are therefore near duplicates, so each is verified against only the earliest one.

Lines within one edit share either their first or their last half, so most variants need not be generated.
Lines are *segmented* recursively: the shared half is hashed into ``context``, and the ``rest`` is split
again until it is short (after Karch, Luxen and Sanders, SPIRE 2010). Contexts unique to one line are
pruned, since none of their variants could match. This introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import (
    hint_shuffle_hash,
    unique_column_name,
    checkpoint_to_parquet,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join

# Line separator. It never occurs within a line, so it also serves as the wildcard.
BREAK = "\n"
# Half lengths are rounded down to a multiple of this, so texts of similar length usually get the same split.
HALF_STEP = 4
# Segment length, in characters, at which recursive splitting stops.
SHORT = 24


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line exactly or within ``max_edits`` edits.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), then by position; the earlier line may
    itself be removed. An edit inserts, deletes or replaces a code point. Lines under ``min_chars`` characters
    only match exactly. Blank lines and null texts are preserved. Rows with the same id and text are treated as
    one document and get the same result; different texts with the same id are ordered by hash.

    All rows are returned, with the original line count in ``n_lines`` and the removed count in ``n_removed_lines``,
    overwriting columns with those names. With one edit, cost is linear in the text size. With k edits, a line
    of n characters has about (2 n) ** k variants, so larger limits are only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("The edit bound cannot be negative")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    texts = docs.select(doc_key.alias("document"), "text")
    duplicates = checkpoint_to_parquet(
        _group_lines_by_document(
            _find_duplicate_positions(texts, max_edits, min_chars)
        ),
        "removed-lines",
    )

    temp_col = unique_column_name(docs)
    dedup_info = F.col(temp_col)
    lines = F.col(temp_col)["lines"]
    duplicate_lookup = hint_shuffle_hash(
        duplicates.select(F.struct("*").alias(temp_col))
    )
    joined = docs.join(duplicate_lookup, doc_key == dedup_info["document"], "left")
    joined = joined.withColumn(
        temp_col,
        F.struct(
            dedup_info["numbers"].alias("numbers"),
            F.split("text", BREAK).alias("lines"),
        ),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), dedup_info["numbers"]
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), BREAK
    )
    return joined.withColumns(
        {
            "text": F.when(dedup_info["numbers"].isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
            "n_removed_lines": F.coalesce(
                F.array_size(dedup_info["numbers"]), F.lit(0)
            ).cast("bigint"),
        }
    ).drop(temp_col)


def _group_lines_by_document(positions: DataFrame) -> DataFrame:
    """Aggregate line positions into a set of line ``numbers`` per ``document``."""
    return (
        positions.select("place.*")
        .groupBy("document")
        .agg(F.collect_set("number").alias("numbers"))
    )


def _find_duplicate_positions(
    texts: DataFrame, edits: int, min_chars: int
) -> DataFrame:
    """Return the position (``place``) of each duplicate line. Exact matching uses digests to avoid shuffling text."""
    line = F.col("line")
    position = F.struct("document", "number").alias("place")
    lines = texts.select(
        "document", F.posexplode(F.split("text", BREAK)).alias("number", "line")
    )
    lines = lines.filter(line.rlike(r"\S")).select(
        position, "line", F.length(line).alias("length")
    )
    contexts = _map_halves(line, F.col("length"), F.lit(0), lambda context, _: context)
    contexts = F.when(F.col("length") >= min_chars, contexts).alias("contexts")
    hashed_lines = checkpoint_to_parquet(
        lines.select("place", F.unhex(F.md5(line)).alias("digest"), contexts), "lines"
    )

    first_occurrences = hashed_lines.groupBy("digest", "contexts").agg(
        F.min("place").alias("place"), F.count("*").alias("copies")
    )
    first_occurrences = checkpoint_to_parquet(first_occurrences, "first-lines")
    duplicate_digests = first_occurrences.filter("copies > 1").select(
        "digest", F.col("place").alias("earliest")
    )
    exact_duplicates = (
        lookup_join(hashed_lines.select("place", "digest"), duplicate_digests, "digest")
        .filter("place > earliest")
        .select("place")
    )
    if not edits:
        return exact_duplicates

    halves = first_occurrences.select("place", F.explode("contexts").alias("context"))
    candidate_positions = checkpoint_to_parquet(
        _group_lines_by_document(
            _filter_shared_contexts(halves) if edits == 1 else halves
        ),
        "suspects",
    )
    candidate_docs = texts.join(
        hint_shuffle_hash(candidate_positions), "document"
    ).withColumn("lines", F.split("text", BREAK))
    line_structs = F.expr(
        "transform(numbers, number -> named_struct('number', number, 'line', lines[number]))"
    )
    candidate_lines = checkpoint_to_parquet(
        candidate_docs.select("document", F.inline(line_structs)).select(
            position, "line"
        ),
        "suspect-lines",
    )
    initial_segments = candidate_lines.selectExpr(
        "place", "0L AS context", "line AS rest", "length(line) AS length"
    )
    variants = _variants(
        _build_candidate_segments(initial_segments) if edits == 1 else initial_segments,
        edits,
    )
    return union_all(
        [exact_duplicates, *_verify_candidates(variants, candidate_lines, edits)]
    )


def _map_halves(
    text: Column,
    length: Column,
    context: Column,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Return an array of ``func(context, rest)`` for each half that ``text`` may share with a text one edit away.

    The half length is determined by the shorter of the two texts.
    """

    def get_half_length(shorter_length: Column) -> Column:
        return (shorter_length / (2 * HALF_STEP)).cast("int") * HALF_STEP

    def map_prefix_and_suffix(size: Column) -> Column:
        prefix_result = func(
            F.xxhash64(context, F.lit("first"), F.left(text, size)),
            F.right(text, length - size),
        )
        suffix_result = func(
            F.xxhash64(context, F.lit("last"), F.right(text, size)),
            F.left(text, length - size),
        )
        return F.array(prefix_result, suffix_result)

    return F.flatten(
        F.transform(
            F.array_distinct(
                F.array(get_half_length(length), get_half_length(length - 1))
            ),
            map_prefix_and_suffix,
        )
    )


def _filter_shared_contexts(pieces: DataFrame) -> DataFrame:
    """Keep rows whose ``context`` occurs in more than one line."""
    position_hash = F.xxhash64("place")
    context_flags = pieces.groupBy("context").agg(
        (F.min(position_hash) < F.max(position_hash)).alias("several")
    )
    return pieces.join(
        checkpoint_to_parquet(
            context_flags.filter("several").select("context"), "contexts"
        ),
        "context",
        "semi",
    )


def _build_candidate_segments(lines: DataFrame) -> DataFrame:
    """Recursively split lines into short segments.

    Any two lines one edit apart yield a pair of segments with the same ``context`` and ``rest`` within one edit.
    """

    def make_segment(context: Column, remainder: Column) -> Column:
        return F.struct(context.alias("context"), remainder.alias("rest"))

    length, levels = F.col("length"), [lines]
    halves = _map_halves(F.col("rest"), length, F.col("context"), make_segment)
    while not (long_segments := levels[-1].filter(length > SHORT)).isEmpty():
        pieces = long_segments.select("place", F.inline(halves)).withColumn(
            "length", F.length("rest")
        )
        levels.append(checkpoint_to_parquet(_filter_shared_contexts(pieces), "pieces"))
    return union_all(levels).filter(length <= SHORT + 1)


def _variants(pieces: DataFrame, edits: int) -> DataFrame:
    """Generate all variants of each segment and hash them into the ``variant`` join key."""
    for _ in range(edits):
        # Even steps insert a wildcard before a character; odd steps replace the character with one.
        exploded = pieces.withColumn(
            "step", F.explode(F.sequence(F.lit(0), 2 * F.length("rest")))
        )
        char_pos = F.expr("int(step DIV 2) + 1")
        replace_len = F.col("step") % 2
        pieces = exploded.select(
            "place",
            "context",
            F.overlay("rest", F.lit(BREAK), char_pos, replace_len).alias("rest"),
        )
    return pieces.select("place", F.xxhash64("context", "rest").alias("variant"))


def _verify_candidates(
    variants: DataFrame, lines: DataFrame, edits: int
) -> list[DataFrame]:
    """Return the positions of lines within edit distance ``edits`` of an earlier line that shares a variant.

    A hash collision can make a line fail verification against its variant's earliest line. That variant is
    then joined again without the earliest line, so a false positive never masks a true match.
    """
    confirmed = []
    while True:
        position_ranges = variants.groupBy("variant").agg(
            F.min("place").alias("earliest"), F.max("place").alias("latest")
        )
        first_occurrences = checkpoint_to_parquet(
            position_ranges.filter("earliest < latest").drop("latest"), "variants"
        )
        later_occurrences = lookup_join(variants, first_occurrences, "variant").filter(
            "place > earliest"
        )
        pairs = checkpoint_to_parquet(
            later_occurrences.select("place", "earliest").distinct(), "line-pairs"
        )
        pairs_with_text = lookup_join(
            pairs.join(lines, "place"),
            lines.toDF("earliest", "other"),
            "earliest",
            like=pairs,
        )
        is_match = F.levenshtein("line", "other", edits) >= 0
        checked = checkpoint_to_parquet(
            pairs_with_text.select("place", "earliest", is_match.alias("near")),
            "checked-lines",
        )
        confirmed.append(checked.filter("near").select("place"))
        false_positives = checked.filter("NOT near")
        if false_positives.isEmpty():
            return confirmed
        unresolved = false_positives.join(union_all(confirmed), "place", "anti")
        retry_variants = (
            later_occurrences.join(unresolved, ["place", "earliest"], "semi")
            .select("variant")
            .distinct()
        )
        variants = checkpoint_to_parquet(
            later_occurrences.join(retry_variants, "variant", "semi").select(
                "place", "variant"
            ),
            "open-variants",
        )

"""Tests comparing line deduplication with a brute-force pairwise edit distance reference."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm import lines
from tillhouse.llm.lines import drop_duplicate_lines
from tillhouse.llm.queries import documents_without_repeated_lines


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen_lines, result = set(), []
    for doc_id, text in sorted(texts):
        retained_lines = []
        for line in text.split("\n"):
            matches = (
                is_within_edit_distance(
                    line, seen, max_edits * (min(len(line), len(seen)) >= min_chars)
                )
                for seen in seen_lines
            )
            if not line.strip(" \t\r\x0b\x0c") or not any(matches):
                retained_lines.append(line)
            if line.strip(" \t\r\x0b\x0c"):
                seen_lines.add(line)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return sort_rows(result)


def make_mutated_corpus(seed, alphabet, lengths):
    """Generate documents from random lines of the given lengths, plus variants within a few edits of each line."""
    rng, all_lines = Random(seed), []
    for length in lengths:
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(6):
            line = rng.choice(variants)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(line))
                line = (
                    line[:pos]
                    + rng.choice(["", *alphabet])
                    + line[pos + rng.randint(0, 1) :]
                )
            variants.append(line)
        all_lines += variants
    rng.shuffle(all_lines)
    return [(i * 37 % 101, "\n".join(all_lines[i::60])) for i in range(60)]


@pytest.mark.parametrize(
    "edits, min_chars, alphabet",
    [(0, 1, "ab "), (1, 10, "abé🙂 "), (1, 1, "ab"), (2, 4, "aaab")],
)
def test_line_dedup_matches_brute_force(spark, edits, min_chars, alphabet):
    texts = make_mutated_corpus(
        edits, alphabet, [*range(70), 96, 97, 200, 515] if edits < 2 else range(20)
    )
    deduped_df = drop_duplicate_lines(
        documents(spark, texts).select("doc_id", "text"), edits, min_chars
    )
    assert rows(deduped_df) == brute_force_line_dedup(texts, edits, min_chars)


def test_variant_hash_collisions_cause_no_false_positives_or_negatives(
    spark, monkeypatch
):
    original_variants = lines._variants
    monkeypatch.setattr(
        lines,
        "_variants",
        lambda *args: original_variants(*args).withColumn("variant", F.lit(0)),
    )
    texts = [
        (1, "the same start, one end"),
        (2, "the same start, or else"),
        (3, "the same start, or elsa"),
    ]
    assert rows(
        drop_duplicate_lines(documents(spark, texts)), "doc_id", "n_removed_lines"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_large_near_duplicate_group_keeps_only_first_occurrence(spark):
    texts = [
        (doc_id, f"Visitors so far: {chr(0x4E00 + doc_id)}, thank you for coming")
        for doc_id in range(6000)
    ]
    assert rows(
        drop_duplicate_lines(documents(spark, texts)).where("text <> ''"), "doc_id"
    ) == [(0,)]


def test_handles_edge_case_and_duplicate_rows(spark):
    long_line = "".join(Random(1).choices("abcdef ", k=5000))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a\n\nb\n\na"),
        (20, "a\n\nb\n\na"),
        (None, "b"),
        (21, f"{long_line}\n{long_line[1:]}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "line", "n_lines", "document", "numbers"
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines"]
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a\n\n"),
        (20, "a\n\n"),
        (None, "b"),
        (21, long_line),
    ]
    assert rows(deduped_df, "doc_id", "text", "numbers") == sort_rows(
        (*row, "extra") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_duplicate_lines(documents(spark, []))) == []


def test_sample_documents_are_deduplicated_without_python_udfs(spark, samples, capsys):
    deduped_df = documents_without_repeated_lines(spark, f"{samples}/sf0.001")
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    texts = rows(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    assert rows(deduped_df) == brute_force_line_dedup(texts, 1, 10)

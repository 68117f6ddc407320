"""Tests for each corpus pipeline stage, using synthetic documents and edge-case inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.tables import checkpoint_to_parquet

FOOTER = "Ka no wa ni sutari pomine, lokata no ka."
# Language and source are null in every row, so source mixing has no source to downsample.
EDGE_CASE_ROWS = [
    (*row, None, None)
    for row in [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (20, prose(2)),
        (20, prose(2)),
    ]
]


def test_each_stage_transforms_previous_stage_output(spark, expected_ids):
    clean_rows = [
        (i, f"{prose(i)}\n{FOOTER}", "aa", "web" if i % 5 else "books")
        for i in range(50)
    ]
    bad_rows = [
        (100, prose("junk").upper()),
        (101, "Too short."),
        (102, prose(3)),
        (103, prose(4).replace("\n", " ")),
    ]
    docs = documents(spark, clean_rows + bad_rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = checkpoint_to_parquet(stage(spark, docs, ""), name)

    assert {row.doc_id for row in outputs["quality_rules"].collect()} == {
        *range(50),
        102,
        103,
    }
    texts = dict(rows(outputs["line_dedup"], "doc_id", "text"))
    assert set(texts) == {*range(50), 103} and [
        doc_id for doc_id, text in texts.items() if FOOTER in text
    ] == [0]
    assert outputs["line_dedup"].filter("n_chars <> length(text)").isEmpty()
    assert {row.doc_id for row in outputs["near_dedup"].collect()} == set(range(50))
    mixed_rows = rows(outputs["source_mixing"], "doc_id", "source")
    assert (
        22 <= Counter(source for _, source in mixed_rows)["books"] <= 25
        and abs(len(mixed_rows) - 50) <= 1
    )
    assert rows(docs, "doc_id", "token_ids") == sort_rows(
        (doc_id, expected_ids(texts[doc_id])) for doc_id, _ in mixed_rows
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", []),
        ("line_dedup", range(7)),
        ("near_dedup", range(7)),
        ("source_mixing", range(3, 7)),
        ("bpe_encoding", range(7)),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name, staying):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "kept",
        "rest",
        "n_removed_lines",
        "weight",
        "token_ids",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    result_rows = result_df.collect()
    assert {row.doc_id for row in result_rows} == {*staying, None, 20}
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes and {
            value for row in result_rows for value in row[5:]
        } == {"extra"}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

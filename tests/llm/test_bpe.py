"""Tests that BPE encoding matches tiktoken and round-trips exactly."""

import sys
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm import bpe
from tillhouse.llm.hashing import mix64
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.llm.queries import token_digests


def make_edge_case_texts(count):
    rng = Random(1)
    fragments = [
        *"asdZ.,'!7 \n\t\0\x1c\x85\u00a0\u2028é灯٣🙂",
        " ",
        "'s",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("size", [0, 1, 65, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = mix64(np.arange(size, dtype=np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_token_ids_match_tiktoken_with_cold_and_warm_cache(codec, expected_ids):
    texts = make_edge_case_texts(20_000)
    expected = list(map(expected_ids, texts))
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert codec.encode(pa.array(texts)[5:]).to_pylist() == expected[5:]


def test_cache_eviction_does_not_change_token_ids(monkeypatch, expected_ids):
    monkeypatch.setattr(bpe, "MEMO_SLOTS", 16)
    codec = bpe.BpeTokenizer.from_ranks()
    texts = make_edge_case_texts(300)
    assert [codec.encode(pa.array([text]))[0].as_py() for text in texts] == list(
        map(expected_ids, texts)
    )


def test_uncached_words_are_merged_in_batches_within_word_boundaries(
    monkeypatch, expected_ids
):
    rng = Random(2)
    codec = bpe.BpeTokenizer.from_ranks()
    merge_calls = []
    text = " ".join(
        "".join(rng.choices("etaoinshé", k=rng.randint(1, 30))) for _ in range(3000)
    )
    monkeypatch.setattr(
        codec,
        "_merge",
        lambda pieces: merge_calls.append(pieces)
        or bpe.BpeTokenizer._merge(codec, pieces),
    )
    assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]
    assert 1 < len(merge_calls) < 10


def test_splitting_matches_tiktoken_across_unicode_code_points(codec, expected_ids):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000]
    sampled = (
        code_points[:0x3100] + code_points[0x3100:0x34000:7] + code_points[0x34000::997]
    )
    texts = [f"{chr(cp)}'s" for cp in sampled]
    token_ids = codec.encode(pa.array(texts)).to_pylist()
    assert not [
        hex(cp)
        for cp, text, actual in zip(sampled, texts, token_ids)
        if actual != expected_ids(text)
    ][:9]


def test_edge_case_and_duplicate_rows_round_trip(spark, codec, expected_ids):
    texts = [*enumerate([prose(1), *EDGE_CASE_TEXTS]), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    expected = sort_rows(
        (doc_id, expected_ids(text), (text or "").encode(), "extra")
        for doc_id, text in texts
    )
    for result_df in (
        bpe.decode(bpe.encode(docs, codec), codec),
        bpe.encode_and_decode(docs, codec),
    ):
        assert result_df.columns == docs.columns
        assert rows(result_df, "doc_id", "token_ids", "decoded", "working0") == expected


def test_unknown_ids_decode_to_null_and_invalid_utf8_to_replacement_characters(
    spark, codec
):
    token_ids_df = spark.createDataFrame(
        enumerate([None, [], [-1], [10**6], [64, None], [64]]),
        "n int, token_ids array<int>",
    )
    assert [
        text for _, text in rows(bpe.decode(token_ids_df, codec), "n", "decoded")
    ] == [b"", b"", None, None, None, b"a"]
    # Deliberately malformed input: 0xFF is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert rows(bpe.encode_and_decode(invalid_utf8_df, codec), "decoded") == [
        ("a\ufffd".encode(),)
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert rows(bpe.encode_and_decode(documents(spark, []), codec)) == []


def test_sample_document_digests_match_tiktoken(spark, samples, expected_ids):
    expected = []
    for doc in pq.read_table(f"{samples}/sf0.001/documents.parquet").to_pylist():
        token_ids = expected_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"] or "")
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert rows(token_digests(spark, f"{samples}/sf0.001")) == sort_rows(expected)

"""Tests that token shards store each document exactly once, in a keyed shuffle order that is resumable from any slot."""

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.permutation import FeistelPermutation
from tillhouse.llm.training_order import (
    read_training_order,
    iter_sequences,
    write_training_order,
)

TEXTS = [
    *enumerate([*map(prose, range(40)), *EDGE_CASE_TEXTS]),
    (3, prose(3)),
    (None, "no id"),
]
SETTINGS = {"sequence_length": 100, "shard_sequences": 128, "key": 9}


def read_shard_bytes(output_dir):
    return {
        file.parent.name: file.read_bytes()
        for file in output_dir.glob("shards/*/part-*")
    }


@pytest.fixture(scope="module")
def written(spark, codec, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    docs = with_conflicting_columns(documents(spark, TEXTS), "tokens", "slot")
    return output_dir, write_training_order(docs, str(output_dir), codec, **SETTINGS)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, 7)(np.arange(size))) == list(range(size))


def test_permutation_decorrelates_adjacent_positions_and_depends_on_key():
    positions = np.arange(20_000)
    perm_a, perm_b = (FeistelPermutation(10**13, key)(positions) for key in (0, 1))
    assert (
        max(
            abs(np.corrcoef(*pair)[0, 1])
            for pair in [
                (perm_a, positions),
                (perm_a, perm_b),
                (perm_a[1:], perm_a[:-1]),
            ]
        )
        < 0.03
    )


def test_inverting_permutation_restores_all_documents(spark, written, expected_ids):
    output_dir, layout = written
    sequences = sorted(
        rows(
            read_training_order(spark, str(output_dir)), "sequence_no", "slot", "tokens"
        )
    )
    sequence_nos, slots, packed_tokens = zip(*sequences)
    assert (
        list(slots)
        == list(FeistelPermutation(layout.sequences, 9)(np.arange(layout.sequences)))
        != list(sequence_nos)
    )
    token_stream = np.frombuffer(b"".join(packed_tokens), layout.token).tolist()
    doc_index = rows(spark.read.parquet(f"{output_dir}/documents"))
    assert (
        sum(size for *_, size in doc_index) == len(token_stream) == layout.total_tokens
    )
    restored = sort_rows(
        (doc_id, token_stream[start : start + size])
        for doc_id, start, size in doc_index
    )
    assert restored == sort_rows(
        (doc_id, [*expected_ids(text), layout.end_of_text]) for doc_id, text in TEXTS
    )


def test_iter_sequences_resumes_from_any_slot(spark, written):
    output_dir, layout = written
    ordered_rows = sorted(
        rows(read_training_order(spark, str(output_dir)), "slot", "n_tokens", "tokens")
    )
    padded = [
        [*np.frombuffer(ids, layout.token), *[layout.end_of_text] * (100 - count)]
        for _, count, ids in ordered_rows
    ]
    for slot in (0, 127, 128, 300, layout.sequences, layout.sequences + 500):
        assert [list(ids) for ids in iter_sequences(str(output_dir), slot)] == padded[
            slot:
        ]
    assert (
        sum(map(len, read_shard_bytes(output_dir).values()))
        == layout.sequences * layout.record.itemsize
    )


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, codec, written, tmp_path, many_partitions
):
    write_training_order(
        documents(spark, TEXTS[::-1]).repartition(5),
        str(tmp_path),
        codec,
        **SETTINGS,
        waves=1,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    tokenizer = BpeTokenizer(
        [*(bytes([byte]) for byte in range(256)), *(b"#%d" % i for i in range(70_000))]
    )
    write_training_order(
        documents(spark, [(1, "ab")]), str(tmp_path), tokenizer, sequence_length=4
    )
    assert [list(ids) for ids in iter_sequences(str(tmp_path))] == [
        [97, 98, 70_256, 70_256]
    ]


def test_empty_input_produces_no_shards_and_existing_output_raises(
    spark, codec, tmp_path
):
    assert write_training_order(documents(spark, []), str(tmp_path), codec).shards == 0
    assert read_training_order(spark, str(tmp_path)).isEmpty() and not list(
        iter_sequences(str(tmp_path))
    )
    with pytest.raises(FileExistsError):
        write_training_order(documents(spark, []), str(tmp_path), codec)

"""Tests comparing the embedding range join with brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import components, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.duckdb_sql import statement
from tillhouse.llm.embeddings import find_near_duplicate_vectors
from tillhouse.llm.queries import near_duplicate_embeddings
from tillhouse.llm.tiles import map_tiles, replicate_to_tiles


def make_vectors_df(spark, records):
    return spark.createDataFrame(
        records, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def test_each_pair_with_an_inner_row_is_generated_by_exactly_one_tile(spark):
    def generate_pairs(tile):
        ids = tile.rows["id"].to_pylist()
        pairs = [
            (ids[i], right_id)
            for i in range(tile.left)
            for right_id in ids[tile.first_partner(i) :]
        ]
        return [[min(pair) for pair in pairs], [max(pair) for pair in pairs]]

    block_exprs = ["3 AS inner_blocks", "4 AS outer_blocks"]
    members_df = spark.range(60).selectExpr(
        "id", "0 AS group", "id < 25 AS inner", *block_exprs
    )
    actual = rows(
        map_tiles(
            replicate_to_tiles(members_df, F.col("id")),
            "one bigint, other bigint",
            generate_pairs,
        )
    )
    assert actual == sort_rows(
        pair for pair in combinations(range(60), 2) if pair[0] < 25
    )


@pytest.mark.parametrize(
    "length, threshold, cell_rows", [(3, 0.995, 20), (5, 0.95, 40), (64, 0.95, 100)]
)
def test_degrees_and_components_match_brute_force(spark, length, threshold, cell_rows):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(500, length))
    dense_cluster = base_vectors[0] + 0.22 * rng.normal(size=(250, length))
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                base_vectors[:30] * 3,
                *[base_vectors[1]] * 40,
            ]
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = list(
        map(
            tuple,
            np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            ).tolist(),
        )
    )
    degrees = Counter(node for edge in edges for node in edge)
    labels = components(range(len(matrix)), edges)

    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_near_duplicate_vectors(
        vectors_df, threshold, cell_rows=cell_rows, block_components=50 * length
    )
    assert rows(result_df) == sort_rows(
        (node, degrees[node], root, node == root) for node, root in labels.items()
    )


def test_invalid_vectors_are_unmatched_and_extreme_values_do_not_overflow(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        *[[math.inf, 0.0]] * 2,
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, -0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
        ),
        "digest",
        "kept",
    )
    expected_unmatched = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, None)
    ]
    expected_matched = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    assert rows(find_near_duplicate_vectors(vectors_df, cell_rows=2)) == sort_rows(
        expected_unmatched + expected_matched
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(make_vectors_df(spark, []))) == []


def test_sample_near_duplicates_match_duckdb_reference(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{samples}/sf0.001/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.execute(statement("near_duplicate_embeddings")).fetchall()
    assert rows(near_duplicate_embeddings(spark, f"{samples}/sf0.001")) == sort_rows(
        expected
    )

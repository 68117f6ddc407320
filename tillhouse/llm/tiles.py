"""Pairwise comparison of a group's rows in tiles of bounded size, without materializing the pairs.

A group's *inner* rows must be compared with all of its rows, while pairs of *outer* rows can be skipped.
Both kinds are hashed into blocks. A tile pairs an inner block on the left with another block on the right;
a *diagonal* tile also compares its left rows with each other. A group with one block of each kind is a single tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import iter_key_ranges

TILE_KEY_COLUMNS = ("group", "left_block", "right_block")
# Number of tiles whose results are returned to Spark in one batch.
TILES_PER_BATCH = 64


def replicate_to_tiles(df: DataFrame, row_key: Column) -> DataFrame:
    """Replicate each row to its tiles, so that every pair with an inner row is compared exactly once.

    ``df`` must have a numeric ``group``, an ``inner`` flag, and the group's block counts ``inner_blocks``
    (at least one) and ``outer_blocks``. Rows are assigned to blocks by a hash of ``row_key``.
    """
    is_inner = F.col("inner")
    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    block = F.col("block")
    paired_block = F.col("partner")
    n_replicas = F.when(
        is_inner, inner_blocks + F.greatest(outer_blocks - 1, F.lit(0))
    ).otherwise(inner_blocks)
    bucketed_df = df.withColumn(
        "block",
        F.pmod(
            F.xxhash64(row_key), F.when(is_inner, inner_blocks).otherwise(outer_blocks)
        ),
    )
    replicated_df = bucketed_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    # The first outer block reuses the diagonal tiles instead of getting its own.
    outer_block = F.when(block == 0, paired_block).otherwise(inner_blocks + block - 1)
    tiled_df = replicated_df.withColumns(
        {
            "left_block": F.when(is_inner, F.least(block, paired_block)).otherwise(
                paired_block
            ),
            "right_block": F.when(is_inner, F.greatest(block, paired_block)).otherwise(
                outer_block
            ),
            "on_left": is_inner & (block <= paired_block),
        }
    )
    return tiled_df.drop("inner", "inner_blocks", "outer_blocks", "block", "partner")


class Tile:
    """The ``rows`` of one tile, with its ``left`` rows first, and their connected component labels (``classes``)."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.group = rows["group"][0].as_py()
        self.left = rows["on_left"].true_count
        self.diagonal = rows["left_block"][0] == rows["right_block"][0]
        self.classes = np.arange(len(rows))

    def first_partner(self, row_index: int) -> int:
        """Return the index of a left row's first comparison candidate. All later rows are also candidates."""
        return row_index + 1 if self.diagonal else self.left

    def link(self, row_index: int, matches: np.ndarray) -> None:
        """Merge the components of the matching rows into the given row's component."""
        should_merge = np.zeros(len(self.classes), bool)
        should_merge[self.classes[matches]] = True
        self.classes[should_merge[self.classes]] = self.classes[row_index]

    def smallest_linked(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum ID in each row's component, which preserves connectivity with one edge per row."""
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, self.classes, ids)
        return min_ids[self.classes]


def map_tiles(
    df: DataFrame, schema: str, compare: Callable[[Tile], Sequence[Any]]
) -> DataFrame:
    """Repartition rows by tile, apply ``compare`` to each tile, and concatenate the columns it returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(list(compare(tile)), schema=arrow_schema)
            for tile in _iter_tiles(batches)
        )
        for _, chunk in groupby(
            enumerate(results), lambda item: item[0] // TILES_PER_BATCH
        ):
            yield pa.concat_batches([result for _, result in chunk])

    return (
        df.repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, F.desc("on_left"))
        .mapInArrow(process_partition, schema)
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in iter_key_ranges(
            *(batch[name].to_numpy() for name in TILE_KEY_COLUMNS)
        )
    )
    for _, tile_chunks in groupby(
        chunks, lambda chunk: [chunk[name][0].as_py() for name in TILE_KEY_COLUMNS]
    ):
        yield Tile(pa.concat_batches(list(tile_chunks)))

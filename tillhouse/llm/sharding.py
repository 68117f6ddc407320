"""Corpus sharding, and resharding that minimizes the bytes moved.

A shard is a sequence of *blocks*, each an immutable folder of Parquet files. Every row stores its
``shard``, its ``slot`` (row index within the shard), its ``size`` and its starting ``byte_offset``.
A manifest lists the blocks. Resharding is planned from shard sizes alone and moves the trailing rows of
over-capacity shards to the end of others. It needs no shuffle, and unaffected blocks are not read.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.flow import ShardTransfer, plan_transfers
from tillhouse.llm.offsets import hash_range_bucket, with_offsets
from tillhouse.llm.tables import (
    PARQUET_OPTIONS,
    quoted_column_names,
    releasing_shuffles,
    unique_column_name,
    checkpoint_to_parquet,
)
from tillhouse.sources.files import SharedPath

MANIFEST_FILENAME = "manifest.json"
BLOCK_BYTES = 32 << 20
# Plans have a few rows per shard, so this bounds the data that is collected and broadcast.
MAX_SHARDS = 1 << 17
PLACEMENT_COLUMNS = ("shard", "slot", "byte_offset", "size")


class Block(NamedTuple):
    """A folder holding ``rows`` consecutive rows of a shard, spanning ``size`` bytes from ``byte_offset``."""

    shard: int
    byte_offset: int
    size: int
    rows: int
    path: str


class _RowBoundary(NamedTuple):
    """A boundary between two rows of a shard."""

    slot: int = 0
    byte_offset: int = 0


@dataclass(frozen=True)
class ShardSet:
    """The blocks that make up all shards. A resharded set shares unchanged blocks with its predecessors."""

    spark: SparkSession
    schema: StructType
    blocks: tuple[Block, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardSet:
        manifest = json.loads(
            SharedPath(spark, f"{folder}/{MANIFEST_FILENAME}").read_text()
        )
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            tuple(Block(*entry) for entry in manifest["blocks"]),
        )

    def read(self, blocks: Sequence[Block] | None = None) -> DataFrame:
        """Read the given blocks (all by default), including the placement columns."""
        paths = [block.path for block in (self.blocks if blocks is None else blocks)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        return Counter(
            {
                shard: end.byte_offset
                for shard, end in _get_shard_ends(self.blocks).items()
            }
        )

    def even_capacities(self, n_shards: int) -> list[int]:
        """Split this set's total size into shard capacities that differ by at most one byte."""
        base_size, remainder = divmod(self.sizes().total(), n_shards)
        return [base_size + (shard < remainder) for shard in range(n_shards)]


def write_shards(
    docs: DataFrame, folder: str, shard: Column, block_bytes: int = BLOCK_BYTES
) -> ShardSet:
    """Write every row, with all its columns, to the shard given by ``shard``, in a new ``folder``.

    A row's size is the UTF-8 byte length of its ``text`` (0 if null) plus 1. A null shard defaults to 0, and
    shard IDs are taken modulo ``MAX_SHARDS``. Rows are ordered by a hash of ``doc_id`` and text, regardless
    of partitioning; duplicate rows get adjacent slots. Sorting is done per block, however large a shard
    is. Existing columns named in ``PLACEMENT_COLUMNS`` are replaced, and empty input produces no blocks.
    """
    rows = docs.select(
        F.struct(*quoted_column_names(docs.drop(*PLACEMENT_COLUMNS))).alias("row"),
        F.pmod(F.coalesce(shard, F.lit(0)), MAX_SHARDS).cast("int").alias("shard"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.xxhash64("doc_id", "text").alias("rank"),
    )
    block_counts = checkpoint_to_parquet(
        rows.groupBy("shard").agg(F.ceil(F.sum("size") / block_bytes).alias("blocks")),
        "shard-sizes",
    )
    bucketed_df = rows.join(F.broadcast(block_counts), "shard").withColumn(
        "bucket", hash_range_bucket(F.col("rank"), F.col("blocks"))
    )
    indexed_df = with_offsets(
        bucketed_df,
        ["shard"],
        ["rank"],
        {"slot": F.lit(1), "byte_offset": F.col("size")},
    )
    block_col = unique_column_name(docs)
    return _write_shard_set(
        indexed_df.select(
            "row.*", *PLACEMENT_COLUMNS, F.col("bucket").alias(block_col)
        ),
        block_col,
        folder,
        [],
    )


def reshard(
    shards: ShardSet,
    folder: str,
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> ShardSet:
    """Rebalance a shard set to the given ``capacities`` in bytes, writing only the affected blocks to ``folder``.

    Transfers come from ``plan_transfers``. Rows are never split: a row that spans a split point goes to the
    shard furthest below its planned size, so a shard can deviate from the plan by about its largest row.
    Rows that do not move keep their slots, and slots remain contiguous. The original set stays readable.
    """
    if len(capacities) > MAX_SHARDS:
        raise ValueError(f"There can be {MAX_SHARDS} shards at most")
    transfers = plan_transfers(shards.sizes(), capacities, zones)
    # Put each shard's self-transfer first, so that only trailing rows move.
    transfers.sort(
        key=lambda transfer: (transfer.source, transfer.source != transfer.target)
    )
    row_ranges = _get_transfer_row_ranges(shards, transfers)

    shard_ends = defaultdict(
        _RowBoundary,
        {
            transfer.source: end
            for transfer, (_, end) in row_ranges.items()
            if transfer.source == transfer.target
        },
    )
    unchanged_blocks = [
        block
        for block in shards.blocks
        if block.byte_offset + block.size <= shard_ends[block.shard].byte_offset
    ]
    moves = []
    for transfer, (start, end) in row_ranges.items():
        slot_delta = byte_delta = 0
        if transfer.source != transfer.target:
            target_end = shard_ends[transfer.target]
            slot_delta = target_end.slot - start.slot
            byte_delta = target_end.byte_offset - start.byte_offset
            shard_ends[transfer.target] = _RowBoundary(
                end.slot + slot_delta, end.byte_offset + byte_delta
            )
        moves.append(
            (
                transfer.source,
                start.slot,
                end.slot,
                transfer.target,
                slot_delta,
                byte_delta,
            )
        )

    affected_df = shards.read(sorted(set(shards.blocks) - set(unchanged_blocks)))
    plan_df = shards.spark.createDataFrame(
        moves, "source int, start long, end long, target int, slots long, bytes long"
    )
    temp_col = unique_column_name(affected_df)
    move, slot = F.col(temp_col), F.col("slot")
    join_condition = (
        (F.col("shard") == move["source"])
        & (slot >= move["start"])
        & (slot < move["end"])
    )
    moved_df = affected_df.join(
        F.broadcast(plan_df.select(F.struct("*").alias(temp_col))), join_condition
    ).withColumns(
        {
            "shard": move["target"],
            "slot": slot + move["slots"],
            "byte_offset": F.col("byte_offset") + move["bytes"],
        }
    )
    return _write_shard_set(
        moved_df.withColumn(temp_col, F.expr(f"byte_offset DIV {block_bytes}")),
        temp_col,
        folder,
        unchanged_blocks,
    )


def _get_shard_ends(blocks: Sequence[Block]) -> dict[int, _RowBoundary]:
    """Return the end boundary (row count and byte size) of each shard."""
    shard_ends: dict[int, _RowBoundary] = defaultdict(_RowBoundary)
    for block in blocks:
        shard_ends[block.shard] = _RowBoundary(
            shard_ends[block.shard].slot + block.rows,
            shard_ends[block.shard].byte_offset + block.size,
        )
    return shard_ends


def _get_transfer_row_ranges(
    shards: ShardSet, transfers: list[ShardTransfer]
) -> dict[ShardTransfer, tuple[_RowBoundary, _RowBoundary]]:
    """Align transfers to row boundaries, returning contiguous row ranges within each source shard."""
    planned_starts, allocated_bytes = {}, Counter()
    for transfer in transfers:
        planned_starts[transfer] = allocated_bytes[transfer.source]
        allocated_bytes[transfer.source] += transfer.size

    starts = dict.fromkeys(transfers, _RowBoundary())
    surplus_bytes: Counter[int] = Counter()
    split_points = [
        (i, transfer.source, planned_starts[transfer])
        for i, transfer in enumerate(transfers)
        if planned_starts[transfer]
    ]
    for (size, slot, offset, _), rows in groupby(
        _find_boundary_rows(shards, split_points), lambda row: row[:4]
    ):
        transfer_indices = [row.number for row in rows]
        candidates = transfers[min(transfer_indices) - 1 : max(transfer_indices) + 1]
        for candidate in candidates:
            surplus_bytes[candidate.target] -= min(
                planned_starts[candidate] + candidate.size, offset + size
            ) - max(planned_starts[candidate], offset)
        best_index = min(
            range(len(candidates)),
            key=lambda index: surplus_bytes[candidates[index].target],
        )
        surplus_bytes[candidates[best_index].target] += size
        for index, candidate in enumerate(candidates[1:], 1):
            starts[candidate] = (
                _RowBoundary(slot, offset)
                if index <= best_index
                else _RowBoundary(slot + 1, offset + size)
            )

    row_ranges = {}
    ends = _get_shard_ends(shards.blocks)
    for transfer in reversed(transfers):
        row_ranges[transfer] = starts[transfer], ends[transfer.source]
        ends[transfer.source] = starts[transfer]
    return dict(reversed(row_ranges.items()))


def _find_boundary_rows(
    shards: ShardSet, split_points: list[tuple[int, int, int]]
) -> list:
    """Return the row at each split point, largest first. Only blocks that contain a split point are read."""
    offsets = defaultdict(list)
    for _, shard, offset in split_points:
        offsets[shard].append(offset)
    blocks = [
        block
        for block in shards.blocks
        if any(
            0 <= split_offset - block.byte_offset < block.size
            for split_offset in offsets[block.shard]
        )
    ]
    splits_df = F.broadcast(
        shards.spark.createDataFrame(split_points, "number int, shard int, cut long")
    )
    boundary_rows = (
        shards.read(blocks)
        .select(*PLACEMENT_COLUMNS)
        .join(splits_df, "shard")
        .filter("cut - byte_offset BETWEEN 0 AND size - 1")
    )
    return sorted(
        boundary_rows.select(
            "size", "slot", "byte_offset", "shard", "number"
        ).collect(),
        reverse=True,
    )


def _write_shard_set(
    df: DataFrame, block_col: str, folder: str, unchanged_blocks: list[Block]
) -> ShardSet:
    """Write rows partitioned by shard and ``block_col``, then commit the set by writing its manifest."""
    spark = df.sparkSession
    schema = df.drop(block_col).schema
    root = SharedPath(spark, f"{folder}/blocks").qualified()
    keyed_df = df.withColumn(block_col, F.concat_ws("_", "shard", block_col))
    with releasing_shuffles(spark):
        keyed_df.sortWithinPartitions(block_col, "slot").write.options(
            **PARQUET_OPTIONS
        ).partitionBy(block_col).parquet(root)

    by_block = (
        spark.read.schema(keyed_df.schema).parquet(root).groupBy(block_col, "shard")
    )
    summaries = by_block.agg(
        F.min("byte_offset"), F.sum("size"), F.count("*")
    ).collect()
    blocks = sorted(
        [
            *unchanged_blocks,
            *(
                Block(*summary, f"{root}/{block_col}={name}")
                for name, *summary in summaries
            ),
        ]
    )
    SharedPath(spark, f"{folder}/{MANIFEST_FILENAME}").create_text(
        json.dumps({"schema": schema.jsonValue(), "blocks": blocks})
    )
    return ShardSet(spark, schema, tuple(blocks))

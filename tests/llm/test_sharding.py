"""Tests for minimum-cost flow against exhaustive search, and for lossless resharding."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import rows
from tillhouse.llm.flow import Arc, min_cost_flow, plan_transfers
from tillhouse.llm.sharding import PLACEMENT_COLUMNS, ShardSet, reshard, write_shards


def get_validated_shard_sizes(shards):
    """Return bytes per shard after asserting that slots and offsets are contiguous and sizes are correct."""
    placements_by_shard = defaultdict(list)
    for shard, slot, offset, size, text in rows(
        shards.read(), *PLACEMENT_COLUMNS, "text"
    ):
        assert size == len((text or "").encode()) + 1
        placements_by_shard[shard].append((slot, offset, size))
    for placements in placements_by_shard.values():
        slots, offsets, sizes = zip(*sorted(placements))
        assert list(slots) == list(range(len(slots))) and list(offsets) == [
            0,
            *accumulate(sizes[:-1]),
        ]
    assert shards.sizes() == {
        shard: sum(size for *_, size in placements)
        for shard, placements in placements_by_shard.items()
    }
    return shards.sizes()


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_maximizes_flow_then_minimizes_cost(seed):
    rng = Random(seed)
    endpoints = ["sa", "sb", "ab", "ba", "ac", "bc", "at", "ct"]
    arcs = [Arc(*pair, rng.randint(1, 2), rng.randint(0, 6)) for pair in endpoints]

    def score_flows(flows):
        inflow = Counter()
        for arc, flow in zip(arcs, flows):
            inflow.update({arc.head: flow, arc.tail: -flow})
        cost = sum(arc.cost * flow for arc, flow in zip(arcs, flows))
        return not any(inflow[node] for node in "abc"), inflow["t"], -cost

    assert score_flows(min_cost_flow(arcs, "s", "t")) == max(
        map(score_flows, product(*(range(arc.capacity + 1) for arc in arcs)))
    )


@pytest.mark.parametrize("old, new", [(1, 1), (3, 9), (9, 3), (2000, 2500)])
def test_transfers_move_only_surplus_and_minimize_cross_zone_traffic(old, new):
    rng = Random(old)
    sizes = {shard: rng.randint(0, 100) for shard in range(old)}
    capacities = [sum(sizes.values()) // new + rng.randint(1, 9) for _ in range(new)]
    zones = {shard: rng.choice("xyz") for shard in range(max(old, new))}
    transfers = plan_transfers(sizes, capacities, zones)

    sent = Counter()
    received = Counter()
    zone_surplus = Counter()
    for source, target, size in transfers:
        sent[source] += size
        received[target] += size
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert sent == Counter(sizes) and received <= capacity_by_shard
    assert (
        sum(size for source, target, size in transfers if source != target)
        == (sent - capacity_by_shard).total()
    )
    for shard, zone in zones.items():
        zone_surplus[zone] += sent[shard] - capacity_by_shard[shard]
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == (+zone_surplus).total()
    )


def test_plan_transfers_raises_on_insufficient_capacity():
    with pytest.raises(ValueError, match="10 bytes"):
        plan_transfers({0: 10}, [4, 5])


def test_resharding_up_and_down_preserves_rows_and_balances_sizes(spark, tmp_path):
    docs = documents(spark, [(i, prose(i, 1 + i * 7 % 40)) for i in range(600)])
    shards = write_shards(
        docs,
        str(tmp_path / "old"),
        F.expr("IF(doc_id % 3 = 0, 0, doc_id % 5)"),
        block_bytes=4000,
    )
    max_doc_size = shards.read().agg(F.max("size")).first()[0]
    for num_shards in (16, 3):
        capacities = shards.even_capacities(num_shards)
        reshard(shards, str(tmp_path / str(num_shards)), capacities, block_bytes=4000)
        shards = ShardSet.open(spark, str(tmp_path / str(num_shards)))
        sizes = get_validated_shard_sizes(shards)
        assert all(
            abs(sizes[shard] - capacity) <= max_doc_size
            for shard, capacity in enumerate(capacities)
        )
        assert rows(shards.read().drop(*PLACEMENT_COLUMNS)) == rows(docs)


def test_unmoved_blocks_are_not_read_or_rewritten(spark, tmp_path):
    docs = documents(spark, [(i, f"text {i:04d}") for i in range(400)])
    old_shards = write_shards(
        docs, str(tmp_path / "old"), F.col("doc_id") % 2, block_bytes=500
    )
    old_placements = set(rows(old_shards.read(), "doc_id", "shard", "slot"))
    (block_file,) = Path(old_shards.blocks[0].path.removeprefix("file:")).glob(
        "*.parquet"
    )
    original_bytes = block_file.read_bytes()
    # Corrupt the file so that any read of this block fails.
    block_file.write_bytes(b"unreadable for the length of the job")
    new_shards = reshard(old_shards, str(tmp_path / "new"), [1800, 2000, 200])
    block_file.write_bytes(original_bytes)

    assert get_validated_shard_sizes(new_shards) == {0: 1800, 1: 2000, 2: 200}
    assert (
        len(old_placements - set(rows(new_shards.read(), "doc_id", "shard", "slot")))
        == 20
    )
    assert len(set(old_shards.blocks) - set(new_shards.blocks)) == 1
    assert (
        reshard(new_shards, str(tmp_path / "same"), [9000] * 3).blocks
        == new_shards.blocks
    )


def test_reshard_handles_edge_case_rows_and_more_shards_than_rows(spark, tmp_path):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice", None, None),
        (None, "twice", None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "shard", "size", "start", "blocks", "bucket"
    )
    old_shards = write_shards(docs, str(tmp_path / "old"), F.col("doc_id") % 2)
    new_shards = reshard(
        old_shards, str(tmp_path / "new"), old_shards.even_capacities(16)
    )
    assert set(get_validated_shard_sizes(new_shards)) <= set(range(16))
    assert rows(new_shards.read().drop(*PLACEMENT_COLUMNS)) == rows(
        docs.drop(*PLACEMENT_COLUMNS)
    )


def test_empty_input_produces_no_blocks(spark, tmp_path):
    old_shards = write_shards(documents(spark, []), str(tmp_path / "old"), F.lit(0))
    new_shards = reshard(
        old_shards, str(tmp_path / "new"), old_shards.even_capacities(4)
    )
    assert not new_shards.blocks and new_shards.read().isEmpty()

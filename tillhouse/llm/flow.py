"""Min-cost flow planning for moving bytes from shards of given sizes into shards of given capacities."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


class ShardTransfer(NamedTuple):
    """A transfer of ``size`` bytes from old shard ``source`` to new shard ``target``. If equal, no data moves."""

    source: int
    target: int
    size: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a min-cost max-flow, computed by successive shortest paths.

    Each phase saturates all paths of the lowest cost and length at once. Residual arc ``2 i`` is arc
    ``i``, and ``2 i + 1`` is its reverse.
    """
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [amount for arc in arcs for amount in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    outgoing = defaultdict(list)
    for arc_id in range(len(heads)):
        outgoing[heads[arc_id ^ 1]].append(arc_id)

    def dist_via(arc_id: int) -> tuple[int, int]:
        cost, hops = dist[heads[arc_id ^ 1]]
        return cost + costs[arc_id], hops + 1

    while True:
        dist, queue = {source: (0, 0)}, deque([source])
        while queue:
            for arc_id in outgoing[queue.popleft()]:
                if residual[arc_id] and (
                    heads[arc_id] not in dist or dist_via(arc_id) < dist[heads[arc_id]]
                ):
                    dist[heads[arc_id]] = dist_via(arc_id)
                    queue.append(heads[arc_id])
        if sink not in dist:
            return residual[1::2]

        admissible = {
            node: [
                i
                for i in outgoing[node]
                if residual[i] and dist_via(i) == dist[heads[i]]
            ]
            for node in dist
        }
        path: list[int] = []
        while admissible[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                amount = min(residual[arc_id] for arc_id in path)
                for arc_id in path:
                    residual[arc_id] -= amount
                    residual[arc_id ^ 1] += amount
                path.clear()
            elif not admissible[node]:
                admissible[heads[path.pop() ^ 1]].pop()
            elif residual[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[ShardTransfer]:
    """Plan transfers that fit the old ``sizes`` into new shards, numbered from 0, while moving the fewest bytes.

    Ties are broken by minimizing traffic between the shards' ``zones``, such as racks.
    Transfers are routed through one hub node per zone, so the network grows linearly with the number of shards.
    """
    total = sum(sizes.values())
    get_zone = (zones or {}).get
    if sum(capacities) < total or min(capacities, default=0) < 0:
        raise ValueError(
            f"Capacities must not be negative, and together must hold {total} bytes"
        )

    arcs = []
    for shard, size in sorted(sizes.items()):
        old_node = ("old", shard)
        arcs += [
            Arc("source", old_node, size, 0),
            Arc(old_node, ("new", shard), size, 0),
        ]
        arcs += [
            Arc(old_node, ("zone", get_zone(shard)), size, 1),
            Arc(old_node, "far", size, 2),
        ]
    for shard, capacity in enumerate(capacities):
        new_node = ("new", shard)
        arcs += [
            Arc(("zone", get_zone(shard)), new_node, capacity, 0),
            Arc("far", new_node, capacity, 0),
        ]
        arcs += [Arc(new_node, "sink", capacity, 0)]

    transfers, hub_inflows = [], defaultdict(deque)
    for arc, flow in zip(arcs, min_cost_flow(arcs, "source", "sink")):
        if arc.cost and flow:
            hub_inflows[arc.head].append((arc.tail[1], flow))
        elif arc.tail[0] == "old" and flow:
            transfers.append(ShardTransfer(arc.tail[1], arc.head[1], flow))
        while arc.tail in hub_inflows and flow:
            shard, available = hub_inflows[arc.tail].popleft()
            transfers.append(ShardTransfer(shard, arc.head[1], min(available, flow)))
            if available > flow:
                hub_inflows[arc.tail].appendleft((shard, available - flow))
            flow -= transfers[-1].size
    return sorted(transfers)

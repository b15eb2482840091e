"""Plan data transfers between shards as a minimum-cost flow problem.

The network has one node per shard and one hub per zone, so its size is independent of the data volume.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple, TypeVar

Giver = TypeVar("Giver")
Taker = TypeVar("Taker")


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from the ``source`` shard to the ``target`` shard."""

    source: int
    target: int
    size: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: "_Arc | None" = None

    @property
    def flow(self) -> int:
        return self.reverse.room


class _MinCostFlowNetwork:
    """A minimum-cost flow network, solved with the successive shortest paths algorithm."""

    def __init__(self) -> None:
        self.arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self.arcs[tail].append(arc)
        self.arcs[head].append(arc.reverse)
        return arc

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost of reaching each node, and the fewest hops at that cost (Bellman-Ford)."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self.arcs[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = cost + arc.cost, hops + 1
                    queue.append(arc.head)
        return distances

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        limit: float,
        admissible_arcs: dict[Hashable, list[_Arc]],
    ) -> int:
        if node == sink:
            return limit
        pushed = 0
        while admissible_arcs[node] and pushed < limit:
            arc = admissible_arcs[node][-1]
            sent = self._push(
                arc.head, sink, min(limit - pushed, arc.room), admissible_arcs
            )
            arc.room, arc.reverse.room, pushed = (
                arc.room - sent,
                arc.reverse.room + sent,
                pushed + sent,
            )
            if pushed < limit:
                admissible_arcs[node].pop()
        return pushed

    def fill(self, source: Hashable, sink: Hashable) -> None:
        """Push the maximum flow from ``source`` to ``sink`` at minimum cost."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self.arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            self._push(source, sink, math.inf, admissible_arcs)


def match_supply_to_demand(
    supplies: Iterable[tuple[Giver, int]], demands: Iterable[tuple[Taker, int]]
) -> Iterator[tuple[Giver, Taker, int]]:
    """Match supplies to demands in order, yielding ``(source, target, amount)``. Their totals must be equal."""
    demands = iter(demands)
    target = None
    remaining_demand = 0
    for source, remaining_supply in supplies:
        while remaining_supply:
            while not remaining_demand:
                target, remaining_demand = next(demands)
            amount = min(remaining_supply, remaining_demand)
            yield source, target, amount
            remaining_supply = remaining_supply - amount
            remaining_demand = remaining_demand - amount


def allocate_capacities(total: int, weights: Mapping[int, float]) -> dict[int, int]:
    """Return integer byte capacities that are proportional to the shard weights and sum exactly to ``total``."""
    cumulative_weights = list(accumulate(map(Fraction, weights.values()), initial=0))
    boundaries = [
        total * weight // cumulative_weights[-1] for weight in cumulative_weights
    ]
    return {
        shard: stop - start
        for shard, (start, stop) in zip(weights, pairwise(boundaries))
    }


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Return the transfers that bring every shard within its capacity while moving the fewest bytes.

    Ties are broken by minimizing the bytes moved between zones, such as racks or regions. A shard
    missing from ``capacities`` is drained, and one missing from ``sizes`` is treated as new.
    """
    total = sum(sizes.values())
    if total > sum(capacities.values()) or any(
        capacity < 0 for capacity in capacities.values()
    ):
        raise ValueError(f"The capacities cannot hold {total} bytes")
    network = _MinCostFlowNetwork()
    supply_arcs = defaultdict(list)
    demand_arcs = defaultdict(list)
    for shard in sorted({*sizes, *capacities}):
        hub = ("zone", (zones or {}).get(shard))
        network.connect("old", shard, sizes.get(shard, 0), 0)
        network.connect(shard, "new", capacities.get(shard, 0), 0)
        supply_arcs[hub].append((shard, network.connect(shard, hub, total, 1)))
        demand_arcs[hub].append((shard, network.connect(hub, shard, total, 0)))
    for hub in supply_arcs:
        demand_arcs[hub].append((None, network.connect(hub, "between zones", total, 1)))
        supply_arcs[hub].append((None, network.connect("between zones", hub, total, 0)))
    network.fill("old", "new")

    def get_flows(arcs: list[tuple[int | None, _Arc]]) -> list[tuple[int | None, int]]:
        return [(shard, arc.flow) for shard, arc in arcs]

    matches = [
        match
        for hub in supply_arcs
        for match in match_supply_to_demand(
            get_flows(supply_arcs[hub]), get_flows(demand_arcs[hub])
        )
    ]
    zone_egress = [(source, size) for source, target, size in matches if target is None]
    zone_ingress = [
        (target, size) for source, target, size in matches if source is None
    ]
    return sorted(
        Transfer(*match)
        for match in [*matches, *match_supply_to_demand(zone_egress, zone_ingress)]
        if None not in match
    )

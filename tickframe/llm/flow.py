"""Minimum-cost flow by the primal-dual method, for networks with one node per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    """An arc of the residual network; ``room`` is its residual capacity."""

    head: Hashable
    room: int
    cost: int
    reverse: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        """The flow on this arc, equal to the residual capacity of its reverse arc."""
        return self.reverse.room


class FlowNetwork:
    """A flow network with integer capacities and non-negative unit costs."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> Arc:
        """Add an arc and return it; its ``flow`` can be read after solving."""
        forward = Arc(head, capacity, cost)
        backward = Arc(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._leaving[tail].append(forward)
        self._leaving[head].append(backward)
        return forward

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow from ``source`` to ``sink``."""
        while sink in (distances := self._distances(source)):
            self._saturate(source, sink, distances)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the shortest distance, as (cost, hops), to each node reachable in the residual network."""
        distances = {source: (0, 0)}
        in_queue = {source}
        queue = deque([source])
        while queue:
            in_queue.remove(node := queue.popleft())
            cost, hops = distances[node]
            for arc in self._leaving[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = (cost + arc.cost, hops + 1)
                    if arc.head not in in_queue:
                        in_queue.add(arc.head)
                        queue.append(arc.head)
        return distances

    def _saturate(
        self,
        source: Hashable,
        sink: Hashable,
        distances: dict[Hashable, tuple[int, int]],
    ) -> None:
        """Push a blocking flow along all shortest paths in one depth-first pass, avoiding a search per shard."""
        admissible_arcs = {
            node: deque(
                arc
                for arc in self._leaving[node]
                if distances.get(arc.head) == (cost + arc.cost, hops + 1)
            )
            for node, (cost, hops) in distances.items()
        }
        path: list[Arc] = []
        while admissible_arcs[source]:
            node = path[-1].head if path else source
            if node == sink:
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck
                path.clear()
            elif not admissible_arcs[node]:
                admissible_arcs[path.pop().reverse.head].popleft()
            elif admissible_arcs[node][0].room:
                path.append(admissible_arcs[node][0])
            else:
                admissible_arcs[node].popleft()

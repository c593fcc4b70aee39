"""Minimum cut of small undirected graphs with a gain or loss on every node."""

from __future__ import annotations

from collections import deque


def chosen_side(gains: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes to choose so that their gains, less the weights of edges they are cut from, are largest.

    Nodes that outweigh all their edges are settled first and passed on to their
    neighbours, which leaves little of most graphs. For the rest, a gain is the capacity from the source to its node, a loss that from the
    node to the sink. Flow is pushed along shortest free paths until none is
    left; the nodes still reachable from the source are chosen.
    """
    left = list(gains)
    free: list[dict[int, float]] = [{} for _ in gains]
    for (a, b), weight in edges.items():
        free[a][b] = free[a].get(b, 0.0) + weight
        free[b][a] = free[b].get(a, 0.0) + weight
    settled: dict[int, bool] = {}
    waiting = list(range(len(gains)))
    while waiting:
        at = waiting.pop()
        if at not in settled and abs(left[at]) > sum(free[at].values()):
            settled[at] = left[at] > 0
            for to, weight in free[at].items():
                left[to] += weight if settled[at] else -weight
                del free[to][at]
                waiting.append(to)
            free[at], left[at] = {}, 0.0
    while True:
        came: dict[int, int] = {i: -1 for i, gain in enumerate(left) if gain > 1e-12}
        queue, sink = deque(came), -1
        while queue and sink < 0:
            at = queue.popleft()
            for to, room in free[at].items():
                if room > 1e-12 and to not in came:
                    came[to] = at
                    if left[to] < -1e-12:
                        sink = to
                        break
                    queue.append(to)
        if sink < 0:
            return [settled.get(i, i in came) for i in range(len(gains))]
        path = [sink]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([left[path[-1]], -left[sink], *(free[a][b] for b, a in zip(path, path[1:]))])
        left[path[-1]] -= flow
        left[sink] += flow
        for b, a in zip(path, path[1:]):
            free[a][b] -= flow
            free[b][a] += flow

"""Exact solver for the transportation problem, running on NumPy arrays within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from docklens.functions.geo import EARTH_RADIUS_M

# Approximate number of arcs added per column generation iteration, in total or per node, whichever gives more.
_NEW_LINKS, _NEW_LINKS_PER_POINT = 250_000, 8
_SUPPLIERS_PER_BLOCK = 128


def min_cost_flows_within_radius(
    sources: np.ndarray,
    sinks: np.ndarray,
    supply: np.ndarray,
    demand: np.ndarray,
    radius_m: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source indices, sink indices and flows of a min-cost max flow between (lat, lon) points.

    Column generation keeps only a subset of arcs in memory. After solving the restricted problem, all
    arcs within the radius are priced block by block, and arcs with negative reduced cost are added. When
    none remain, the node potentials are dual feasible, which proves the solution optimal over all arcs.
    """
    amounts = np.r_[supply, demand]
    max_cost = int(radius_m * 1000) + 1
    arcs_per_node = max(_NEW_LINKS // max(len(amounts), 1), _NEW_LINKS_PER_POINT)
    arcs = np.empty((3, 0), np.int64)
    flow = np.empty(0, np.int64)
    potentials = _default_potentials(len(supply), amounts, max_cost)
    while True:
        blocks = _iter_arcs_within_radius(sources, sinks, radius_m)
        extended_arcs = np.hstack(
            [
                arcs,
                *(
                    _select_entering_arcs(block, potentials, arcs_per_node, len(supply))
                    for block in blocks
                ),
            ]
        )
        if extended_arcs.size == arcs.size:
            return arcs[0, flow > 0], arcs[1, flow > 0] - len(supply), flow[flow > 0]
        arcs = extended_arcs
        flow, connected_nodes, new_potentials = _solve_min_cost_flow(
            *arcs, amounts, max_cost
        )
        potentials[connected_nodes] = new_potentials


def min_cost_flows(
    supplier: np.ndarray, receiver: np.ndarray, cost: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Return each arc's flow in a min-cost max flow. Nodes are indices into ``amounts``; costs must be integers."""
    return _solve_min_cost_flow(supplier, receiver, cost, amounts, cost.max(initial=0))[
        0
    ]


def _iter_arcs_within_radius(
    sources: np.ndarray, sinks: np.ndarray, radius_m: float
) -> Iterator[np.ndarray]:
    """Yield a three-row array per supplier block: supplier, receiver (indexed after the suppliers), distance in mm."""
    (lat, lon), (sink_lat, sink_lon) = np.radians(sources).T, np.radians(sinks).T
    lat_order = np.argsort(lat, kind="stable")
    lat_margin = 1.001 * radius_m / EARTH_RADIUS_M
    for start in range(0, len(lat), _SUPPLIERS_PER_BLOCK):
        block = lat_order[start : start + _SUPPLIERS_PER_BLOCK, None]
        nearby = np.flatnonzero(
            (sink_lat >= lat[block[0]] - lat_margin)
            & (sink_lat <= lat[block[-1]] + lat_margin)
        )
        lat_term = np.sin((sink_lat[nearby] - lat[block]) / 2)
        lon_term = np.sin((sink_lon[nearby] - lon[block]) / 2)
        haversine = (
            lat_term**2 + np.cos(lat[block]) * np.cos(sink_lat[nearby]) * lon_term**2
        )
        distance_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        row, column = np.nonzero(distance_m <= radius_m)
        yield np.stack(
            [
                block[row, 0],
                nearby[column] + len(lat),
                (distance_m[row, column] * 1000).astype(np.int64),
            ]
        )


def _select_entering_arcs(
    arcs: np.ndarray, potentials: np.ndarray, arcs_per_node: int, num_suppliers: int
) -> np.ndarray:
    """Select each node's top improving arcs, plus a random sample in case all suppliers prefer the same receivers."""
    gain = -arcs[2] - potentials[arcs[0]] - potentials[arcs[1]]
    arcs = arcs[:, np.flatnonzero(gain > 0)[np.argsort(-gain[gain > 0], kind="stable")]]
    selected = (
        np.random.default_rng(0).random(arcs.shape[1]) * arcs.shape[1]
        < _SUPPLIERS_PER_BLOCK * arcs_per_node / 4
    )
    for nodes, quota in (
        (arcs[0], arcs_per_node),
        (arcs[1], max(arcs_per_node * _SUPPLIERS_PER_BLOCK // num_suppliers, 1)),
    ):
        order = np.argsort(nodes, kind="stable")
        selected[order] |= (
            np.arange(len(nodes)) - np.searchsorted(nodes[order], nodes[order]) < quota
        )
    return arcs[:, selected]


def _default_potentials(
    num_suppliers: int, amounts: np.ndarray, max_cost: int
) -> np.ndarray:
    """Return potentials for isolated nodes: the negated unmoved-unit penalty for suppliers and 0 for receivers."""
    return np.where(
        np.arange(len(amounts)) < num_suppliers,
        -_unmoved_unit_penalty(amounts, max_cost),
        0,
    )


def _unmoved_unit_penalty(amounts: np.ndarray, max_cost: int) -> int:
    return 1 + len(amounts) * max_cost


def _solve_min_cost_flow(
    supplier: np.ndarray,
    receiver: np.ndarray,
    cost: np.ndarray,
    amounts: np.ndarray,
    max_cost: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the arc flows, the non-isolated nodes and their potentials.

    A new arc is improving if its reduced cost (cost plus both endpoint potentials) is negative.
    A dummy node balances the problem: it absorbs unmoved supply at a cost above that of any real path
    and covers unmet demand at zero cost. Uses successive shortest paths, augmenting along a whole
    shortest-path forest per iteration. Searches alternate between starting from surplus and deficit
    nodes, so that both sides find augmenting paths.
    """
    dummy = len(amounts)
    supply_nodes = np.unique(supplier)
    demand_nodes = np.unique(receiver)
    tail = np.r_[supplier, supply_nodes, np.full(len(demand_nodes), dummy)]
    head = np.r_[receiver, np.full(len(supply_nodes), dummy), demand_nodes]
    dummy_cost = np.r_[
        np.full(len(supply_nodes), _unmoved_unit_penalty(amounts, max_cost)),
        np.full(len(demand_nodes), 0),
    ]
    reduced_cost = np.r_[cost, dummy_cost]
    surplus = np.zeros(dummy + 1, np.int64)
    surplus[supply_nodes], surplus[demand_nodes] = (
        amounts[supply_nodes],
        -amounts[demand_nodes],
    )
    surplus[dummy] = -surplus.sum()

    flow = np.zeros(len(tail), np.int64)
    cutoff = 1 + cost.max(initial=0)
    while surplus.any():
        # Build the residual graph. Arcs with flow get a reverse arc and have zero reduced cost in both directions.
        active = np.flatnonzero(flow)
        arc = np.r_[: len(flow), active]
        residual_tail = np.r_[tail, head[active]]
        residual_head = np.r_[head, tail[active]]
        distance, pred_arc = _shortest_paths(
            residual_tail, residual_head, reduced_cost[arc], surplus > 0, cutoff
        )
        reduced_cost += distance[tail] - distance[head]
        targets = np.flatnonzero((surplus < 0) & (pred_arc >= 0))
        # Short searches are cheap, so limit the next one to a small multiple of the distance this one needed.
        cutoff = 4 * (distance[targets].min(initial=cutoff) + cutoff // 8 + 1)
        for target in targets[np.argsort(distance[targets], kind="stable")]:
            source, residual_path = _reconstruct_path(target, pred_arc, residual_tail)
            path = arc[residual_path]
            is_backward = residual_path >= len(flow)
            bottleneck = flow[path[is_backward]].min(
                initial=min(surplus[source], -surplus[target])
            )
            flow[path] += np.where(is_backward, -bottleneck, bottleneck)
            surplus[source] -= bottleneck
            surplus[target] += bottleneck
        # Reverse the graph to search from the other side; flows and reduced costs are unchanged.
        tail, head, surplus = head, tail, -surplus
    return (
        flow[: len(cost)],
        np.r_[supply_nodes, demand_nodes],
        reduced_cost[len(cost) :] - dummy_cost,
    )


def _reconstruct_path(
    node: int, pred_arc: np.ndarray, tail: np.ndarray
) -> tuple[int, np.ndarray]:
    """Follow predecessor arcs back from ``node`` and return the source and the arcs traversed."""
    path = []
    while (arc := pred_arc[node]) >= 0:
        path.append(arc)
        node = tail[arc]
    return node, np.array(path)


def _shortest_paths(
    tail: np.ndarray,
    head: np.ndarray,
    weight: np.ndarray,
    is_source: np.ndarray,
    cutoff: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's distance from the nearest source and its predecessor arc, using Bellman-Ford.

    Distances are capped at ``cutoff``. Sources and nodes at or beyond the cutoff have predecessor -1.
    """
    eligible = np.flatnonzero(weight < cutoff)
    tail = tail[eligible]
    head = head[eligible]
    weight = weight[eligible]
    distance = np.where(is_source, 0, cutoff)
    pred_arc = np.full(len(is_source), -1)
    improved = is_source
    while improved.any():
        frontier_arcs = np.flatnonzero(improved[tail])
        prev_distance = distance.copy()
        reached = head[frontier_arcs]
        new_distance = distance[tail[frontier_arcs]] + weight[frontier_arcs]
        np.minimum.at(distance, reached, new_distance)
        improved = distance < prev_distance
        is_best = improved[reached] & (new_distance == distance[reached])
        pred_arc[reached[is_best]] = eligible[frontier_arcs[is_best]]
    return distance, pred_arc

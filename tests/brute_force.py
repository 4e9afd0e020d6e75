"""Naive reference implementations of the graph and model algorithms, used as test oracles."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


def find_path_ends(successors: dict[int, int]) -> Iterator[tuple[int, int, int, bool]]:
    """Yield ``(start node, last node, hop count, has cycle)`` for the path from each start node."""
    for start in successors:
        node, visited = start, {start}
        while node in successors and successors[node] not in visited:
            node = successors[node]
            visited.add(node)
        yield start, node, len(visited) - 1, node in successors


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.get, frontier)) - component
        components.add(frozenset(component))
        unvisited -= component
    return components


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-logits))


def fit_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalties: list[float]
) -> np.ndarray:
    """Fit logistic regression by Newton's method, minimizing log loss plus ``sum(penalties * coefficients**2) / 2``."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probs = logistic(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + np.diag(penalties)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + penalties * coefficients
        )
        coefficients -= step
        if np.abs(step).max() < 1e-11:
            break
    return coefficients

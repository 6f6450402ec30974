"""Brute-force, all-pairs reference implementations of the operators."""

from itertools import combinations


def find_connected_components(ids, are_linked):
    """Return each node's (smallest ID in its component, degree), in the order of ``ids``."""
    neighbours = [[] for _ in ids]
    for left, right in combinations(range(len(ids)), 2):
        if are_linked(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    component_ids = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += neighbours[node]
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]

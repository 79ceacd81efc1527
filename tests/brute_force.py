"""Brute-force reference implementations of the distributed algorithms."""

from collections import defaultdict

import numpy as np

from spinweave.forests.model import Node


def fit_best_first_tree(features, labels, max_leaves):
    """Fit a regression tree best-first, searching every leaf, feature and threshold per split."""
    labels = np.asarray(labels)
    leaves = {1: np.arange(len(labels))}
    tree = {1: Node(labels.mean(), len(labels), labels.var())}
    while len(leaves) < max_leaves:
        best_gain, best_split = 1e-9, None
        for node_id, rows in sorted(leaves.items()):
            for feature in features:
                order = rows[np.argsort(features[feature].to_numpy()[rows])]
                values = features[feature].to_numpy()[order]
                sums = np.cumsum(labels[order] - labels[order].mean())[:-1]
                n_left = np.arange(1, len(rows))
                gains = (sums**2 / n_left + sums**2 / n_left[::-1]) * (
                    values[:-1] < values[1:]
                )
                if len(gains) and gains.max() > best_gain * (1 + 1e-9):
                    i = np.argmax(gains >= gains.max() * (1 - 1e-9))
                    best_gain = gains.max()
                    best_split = (node_id, feature, values[i : i + 2].mean())
        if best_split is None:
            break
        node_id, feature, threshold = best_split
        rows = leaves.pop(node_id)
        goes_left = features[feature].to_numpy()[rows] <= threshold
        tree[node_id] = tree[node_id]._replace(feature=feature, threshold=threshold)
        for child_id, child_rows in (
            (2 * node_id, rows[goes_left]),
            (2 * node_id + 1, rows[~goes_left]),
        ):
            leaves[child_id] = child_rows
            tree[child_id] = Node(
                labels[child_rows].mean(), len(child_rows), labels[child_rows].var()
            )
    return tree


def predict_tree(tree, row):
    node_id = 1
    while (node := tree[node_id]).is_split:
        value = row.get(node.feature)
        goes_left = value is not None and np.isfinite(value) and value <= node.threshold
        node_id = 2 * node_id + (not goes_left)
    return node.value


def components(edges):
    """Find the connected components of (graph, a, b) edges.

    Return a set of (graph, node, smallest node in the component, component size) tuples.
    """
    neighbours = defaultdict(set)
    for graph, a, b in edges:
        neighbours[graph, a].add(b)
        neighbours[graph, b].add(a)
    component_by_node = {}
    for graph, start in neighbours:
        if (graph, start) in component_by_node:
            continue
        members, frontier = {start}, {start}
        while frontier:
            frontier = (
                set().union(*(neighbours[graph, node] for node in frontier)) - members
            )
            members |= frontier
        component_by_node |= dict.fromkeys(
            ((graph, node) for node in members), (min(members), len(members))
        )
    return {
        (*node_key, *component) for node_key, component in component_by_node.items()
    }

"""Fitted tree and forest models, with conversion to and from a node table."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spinweave.sources.scratch import create_local_table
from spinweave.sources.tables import SCHEMAS, schema_to_ddl

# Forests are sent to every scoring task, so their size is checked at load time.
MAX_NODES = 1_000_000
ROOT = 1


class Node(NamedTuple):
    """A tree node: the mean, count and population variance of its labels, and an optional split."""

    value: float
    n_samples: int
    impurity: float
    feature: str | None = None
    threshold: float | None = None

    @property
    def is_split(self) -> bool:
        return self.feature is not None

    @property
    def squared_error(self) -> float:
        return self.n_samples * self.impurity

    def as_leaf(self) -> Node:
        return self._replace(feature=None, threshold=None)


# Nodes keyed by id. Split node n routes finite values <= threshold to 2n and all others to 2n + 1.
Tree = dict[int, Node]


def child_ids(node_id: int) -> tuple[int, int]:
    return 2 * node_id, 2 * node_id + 1


def gain(tree: Tree, node_id: int) -> float:
    """Return the reduction in the sum of squared errors from a node's split."""
    left, right = child_ids(node_id)
    return (
        tree[node_id].squared_error
        - tree[left].squared_error
        - tree[right].squared_error
    )


def limit_leaves(tree: Tree, max_leaves: int) -> Tree:
    """Prune to at most `max_leaves` leaves, expanding splits from the root, highest gain first."""
    pruned = {ROOT: tree[ROOT].as_leaf()}
    for _ in range(max_leaves - 1):
        frontier = [
            nid for nid in pruned if tree[nid].is_split and not pruned[nid].is_split
        ]
        if not frontier:
            break
        best_id = max(frontier, key=lambda nid: (gain(tree, nid), -nid))
        pruned[best_id] = tree[best_id]
        pruned.update((child, tree[child].as_leaf()) for child in child_ids(best_id))
    return pruned


def limit_depth(tree: Tree, max_depth: int) -> Tree:
    """Prune the tree to its first `max_depth` levels of splits."""
    return {
        node_id: node if node_id.bit_length() <= max_depth else node.as_leaf()
        for node_id, node in tree.items()
        if node_id.bit_length() <= max_depth + 1
    }


@dataclass(frozen=True)
class Forest:
    """An ensemble that averages its trees' predictions. `seed` reproduces the bootstrap samples."""

    trees: tuple[Tree, ...] = ()
    seed: int | None = None

    @property
    def splits(self) -> list[Node]:
        return [node for tree in self.trees for node in tree.values() if node.is_split]

    @property
    def features(self) -> set[str]:
        return {node.feature for node in self.splits}

    @property
    def leaf_range(self) -> tuple[float, float]:
        values = [
            node.value
            for tree in self.trees
            for node in tree.values()
            if not node.is_split
        ]
        return min(values), max(values)

    def with_max_leaves(self, max_leaves: int) -> Forest:
        return replace(
            self, trees=tuple(limit_leaves(tree, max_leaves) for tree in self.trees)
        )

    def with_max_depth(self, max_depth: int) -> Forest:
        return replace(
            self, trees=tuple(limit_depth(tree, max_depth) for tree in self.trees)
        )

    def with_first_trees(self, n_trees: int) -> Forest:
        return replace(self, trees=self.trees[:n_trees])

    def importances(self) -> dict[str, float]:
        """Return each used feature's percentage of gain, averaged over trees with positive gain."""
        gain_shares: Counter[str] = Counter()
        n_trees_with_gain = 0
        for tree in self.trees:
            gains = [
                (node.feature, gain(tree, nid))
                for nid, node in tree.items()
                if node.is_split
            ]
            tree_gain = sum(split_gain for _, split_gain in gains)
            if tree_gain > 0:
                n_trees_with_gain += 1
                for feature, split_gain in gains:
                    gain_shares[feature] += split_gain / tree_gain
        return {
            feature: 100 * share / n_trees_with_gain
            for feature, share in gain_shares.items()
        }


def build_node_table(spark: SparkSession, forests: Mapping[str, Forest]) -> DataFrame:
    """Convert forests keyed by target to a DataFrame with one row per node."""
    rows = [
        (
            target,
            tree_no,
            node_id,
            n.feature,
            n.threshold,
            n.value,
            n.n_samples,
            n.impurity,
        )
        for target, forest in forests.items()
        for tree_no, tree in enumerate(forest.trees)
        for node_id, n in sorted(tree.items())
    ]
    return create_local_table(spark, rows, schema_to_ddl(SCHEMAS["saved_forests"]))


def load_forests(nodes: DataFrame) -> dict[str, Forest]:
    """Load forests from a node table. Nodes missing a feature, threshold or child become leaves."""
    rows = nodes.limit(MAX_NODES + 1).toArrow().to_pylist()
    if len(rows) > MAX_NODES:
        raise ValueError(
            f"forests of more than {MAX_NODES} nodes are too large to score with"
        )
    raw_trees: dict[tuple[str, int], Tree] = defaultdict(dict)
    for row in rows:
        raw_trees[row["target"], row["tree_no"]][row["node_no"]] = Node(
            row["node_value"],
            row["n_samples"],
            row["impurity"],
            row["feature"],
            row["threshold"],
        )
    trees_by_target = defaultdict(list)
    for (target, _), tree in sorted(raw_trees.items()):
        if ROOT in tree:
            trees_by_target[target].append(_extract_subtree(tree, ROOT))
    return {target: Forest(tuple(trees)) for target, trees in trees_by_target.items()}


def _extract_subtree(tree: Tree, node_id: int) -> Tree:
    node = tree[node_id]
    left, right = child_ids(node_id)
    if (
        node.feature is None
        or node.threshold is None
        or left not in tree
        or right not in tree
    ):
        return {node_id: node.as_leaf()}
    if math.isnan(node.threshold):
        node = node._replace(threshold=math.inf)
    return {
        node_id: node,
        **_extract_subtree(tree, left),
        **_extract_subtree(tree, right),
    }

"""Training bagged squared-error forests level by level, all of them in the same passes.

MLlib has no leaf limit, hides its bootstrap draws and fits one forest per call. Here every tree of
every requested forest shares one pass per level: four targets times three folds of three-leaf
trees cost two passes, and the draws can be replayed for out-of-bag scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.forests.batches import GROUP, ROW_KEY, splitmix64
from spinweave.forests.binning import Binning
from spinweave.forests.model import ROOT, Forest, Node, Tree, child_ids, limit_leaves
from spinweave.forests.splits import BYTES_PER_BIN, N_MOMENTS, TreeFrontier, find_splits
from spinweave.forests.thresholds import (
    LabelRange,
    Subset,
    Thresholds,
    compute_thresholds,
)
from spinweave.functions.numeric import finite_sql, quoted
from spinweave.sources.scratch import cached

# Histograms that one task may hold. A level that needs more takes several passes.
MAX_HISTOGRAM_BYTES = 128 * 2**20
# Leaves of one tree whose histograms are shuffled together.
MAX_LEAVES_PER_CHUNK = 32

Name = TypeVar("Name", bound=Hashable)


@dataclass(frozen=True)
class ForestSettings:
    """`max_features` is the number of random candidates per split; None means all features."""

    n_trees: int
    max_depth: int
    max_leaves: int | None = None
    max_features: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 1 <= self.max_depth <= 30:
            raise ValueError(
                "a forest needs at least one tree, and a depth from 1 to 30"
            )
        if self.max_leaves is not None and self.max_leaves < 2:
            raise ValueError("max_leaves must be at least 2")
        if self.max_features is not None and self.max_features < 1:
            raise ValueError("max_features must be at least 1")

    @property
    def n_levels(self) -> int:
        return (
            min(self.max_depth, self.max_leaves - 1)
            if self.max_leaves
            else self.max_depth
        )


@dataclass(frozen=True)
class ForestTask:
    """A forest to fit on the rows of `group` where the SQL expression `label` is finite."""

    label: str
    settings: ForestSettings
    group: int = 0

    def where(self, condition: str) -> ForestTask:
        """The same forest, fitted only on the rows that meet a SQL condition."""
        return replace(self, label=f"if({condition}, {self.label}, NULL)")


def _sample_candidate_features(
    features: Sequence[str],
    usable: Collection[str],
    settings: ForestSettings,
    *place: int,
) -> list[str]:
    """The usable features that a node may split on, drawn by its tree and number alone."""
    lots = splitmix64(np.arange(len(features)), settings.seed, *place)
    in_turn = [at for at in lots.argsort().tolist() if features[at] in usable]
    return [features[at] for at in sorted(in_turn[: settings.max_features])]


class _GrowingTree:
    def __init__(
        self,
        task: ForestTask,
        tree_no: int,
        labels: LabelRange,
        features: Sequence[str],
        thresholds: Thresholds,
    ) -> None:
        self.task = task
        self.tree_no = tree_no
        self.labels = labels
        self.features = features
        self.thresholds = thresholds
        # A tree whose draw turns out to be empty keeps this root.
        self.nodes: Tree = {ROOT: Node(labels.clip(labels.centre), 0, 0.0)}

    def candidates(self, number: int) -> list[str]:
        settings = self.task.settings
        return _sample_candidate_features(
            self.features, self.thresholds, settings, self.tree_no, number
        )

    def open_leaves(self, level: int) -> Iterator[TreeFrontier]:
        """The leaves on this level that may split."""
        task = self.task
        leaves = [
            number
            for number, node in self.nodes.items()
            if number.bit_length() - 1 == level < task.settings.n_levels
            and (number == ROOT or node.impurity > 0)
        ]
        for piece in batched(leaves, MAX_LEAVES_PER_CHUNK):
            choice = {number: self.candidates(number) for number in piece}
            draw = task.settings.seed, self.tree_no
            yield TreeFrontier(self.nodes, choice, task.label, task.group, *draw)

    def record(
        self, leaf: int, moments: Sequence[float], feature: str | None, bin_no: int
    ) -> None:
        """Take in a leaf's moments on either side of its best split, if it has one."""
        origin = self.nodes[leaf].value

        def summarize(n: float, total: float, squares: float) -> Node:
            impurity = max(squares / n - (total / n) * (total / n), 0.0)
            return Node(self.labels.clip(origin + total / n), int(n), impurity)

        left = moments[:N_MOMENTS]
        right = moments[N_MOMENTS:]
        self.nodes[leaf] = summarize(*(a + b for a, b in zip(left, right, strict=True)))
        if feature is not None:
            threshold = float(self.thresholds[feature][bin_no])
            self.nodes[leaf] = self.nodes[leaf]._replace(
                feature=feature, threshold=threshold
            )
            self.nodes.update(
                zip(child_ids(leaf), (summarize(*left), summarize(*right)))
            )

    def enforce_leaf_limit(self) -> None:
        """A split that loses on the levels known so far cannot win once more are known."""
        if self.task.settings.max_leaves:
            self.nodes = limit_leaves(self.nodes, self.task.settings.max_leaves)


def fit_forests(
    frame: DataFrame,
    features: Sequence[str],
    tasks: Mapping[Name, ForestTask],
    row_key: Sequence[str] = ("id",),
    group: str | None = None,
    n_bins: int = 128,
) -> dict[Name, Forest]:
    """Fit one forest per task. `frame` is read three times, so it should be materialized.

    The columns in `row_key` identify a row and decide its draws. Missing feature values go to the
    right of every split. With an integer `group` column, a task sees only its group's rows. Each
    forest's thresholds come from all of its own rows, and from no others. A task without any label
    gives a forest without trees.
    """
    if not 2 <= n_bins <= 256:
        raise ValueError("n_bins must be from 2 to 256")
    if not features:
        frame, features = frame.withColumn("_constant", F.lit(0.0)), ["_constant"]
    expressions = dict.fromkeys(task.label for task in tasks.values())
    labels = {text: f"_label_{index}" for index, text in enumerate(expressions)}
    rows = frame.selectExpr(
        f"xxhash64({', '.join(map(quoted, row_key))}) AS {ROW_KEY}",
        f"int({quoted(group) if group else 0}) AS {GROUP}",
        *(
            f"{finite_sql(f'double({text})')} AS {name}"
            for text, name in labels.items()
        ),
        # Not aliased: Catalyst doubles its constraints for each alias of a stacked model's input.
        *map(quoted, features),
    ).where(F.col(GROUP).isin(sorted({task.group for task in tasks.values()})))

    subsets = {
        name: Subset(task.group, labels[task.label]) for name, task in tasks.items()
    }
    wanted: dict[Subset, list[ForestSettings]] = defaultdict(list)
    for name, subset in subsets.items():
        wanted[subset].append(tasks[name].settings)
    ranges, thresholds = _compute_usable_thresholds(rows, features, wanted, n_bins)

    forests: dict[Name, list[_GrowingTree]] = {name: [] for name in tasks}
    for name, subset in subsets.items():
        if subset in ranges:
            task = replace(tasks[name], label=subset.label)
            forests[name] = [
                _GrowingTree(
                    task, tree_no, ranges[subset], features, thresholds[subset]
                )
                for tree_no in range(task.settings.n_trees)
            ]
    if growing := [tree for trees in forests.values() for tree in trees]:
        _grow_trees(growing, rows, Binning(thresholds, n_bins))
    return {
        name: Forest(tuple(tree.nodes for tree in trees), tasks[name].settings.seed)
        for name, trees in forests.items()
    }


def fit_forest(
    frame: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    row_key: Sequence[str] = ("id",),
) -> Forest:
    """Fit a single forest for the column `label`."""
    task = ForestTask(quoted(label), settings)
    return fit_forests(frame, features, {label: task}, row_key)[label]


def _compute_usable_thresholds(
    rows: DataFrame,
    features: Sequence[str],
    forests: Mapping[Subset, Sequence[ForestSettings]],
    n_bins: int,
) -> tuple[dict[Subset, LabelRange], dict[Subset, Thresholds]]:
    """Each subset's label range, and the thresholds of the varying features that its nodes draw.

    Features that no node draws are not read, unless a constant one has to yield its draws to them.
    """
    drawn = {
        subset: _collect_sampled_features(features, features, own)
        for subset, own in forests.items()
    }
    ranges, found = compute_thresholds(rows, drawn, n_bins)
    reserves = {
        subset: set(features) - set(points)
        for subset, points in found.items()
        if len(points) < len(features) and not all(map(len, points.values()))
    }
    _, further = compute_thresholds(rows, reserves, n_bins)

    usable = {}
    for subset in ranges:
        points = found[subset] | further.get(subset, {})
        # Without a varying feature, a constant one still serves to count the root.
        varying = {name for name in points if len(points[name])} or features[:1]
        names = _collect_sampled_features(features, varying, forests[subset])
        usable[subset] = {name: points[name] for name in names}
    return ranges, usable


def _collect_sampled_features(
    features: Sequence[str], usable: Collection[str], forests: Sequence[ForestSettings]
) -> list[str]:
    drawn: set[str] = set()
    for settings in forests:
        for tree_no in range(settings.n_trees):
            for number in range(ROOT, 2**settings.n_levels):
                if len(drawn) == len(usable):
                    return sorted(drawn)
                drawn.update(
                    _sample_candidate_features(
                        features, usable, settings, tree_no, number
                    )
                )
    return sorted(drawn)


def _grow_trees(
    growing: Sequence[_GrowingTree], rows: DataFrame, binning: Binning
) -> None:
    with cached(binning.pack(rows)) as blocks:
        for level in range(max(tree.task.settings.n_levels for tree in growing)):
            frontier = [
                (tree, piece) for tree in growing for piece in tree.open_leaves(level)
            ]
            for portion in _batch_by_memory_limit(frontier, binning.n_bins):
                for found in find_splits(
                    blocks, binning, [piece for _, piece in portion]
                ):
                    tree, piece = portion[found["tree"]]
                    leaf, candidate = found["leaf"], found["candidate"]
                    feature = (
                        piece.candidates[leaf][candidate] if candidate >= 0 else None
                    )
                    tree.record(leaf, found["moments"], feature, found["bin"])
            for tree in growing:
                tree.enforce_leaf_limit()


def _batch_by_memory_limit(
    frontier: Sequence[tuple[_GrowingTree, TreeFrontier]], n_bins: int
) -> Iterator[list[tuple[_GrowingTree, TreeFrontier]]]:
    capacity = MAX_HISTOGRAM_BYTES // (BYTES_PER_BIN * n_bins)
    portion, used = [], 0
    for tree, piece in frontier:
        if portion and used + piece.n_histograms > capacity:
            yield portion
            portion, used = [], 0
        portion.append((tree, piece))
        used += piece.n_histograms
    if portion:
        yield portion

"""Histogram-based split finding for many frontier nodes in a single pass over the binned rows.

Each task aggregates its rows into one label histogram per node. The histograms are shuffled by
tree, then merged to select each tree's splits. Rows are never shuffled, and only the splits are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinweave.forests.batches import (
    bootstrap_counts,
    limit_partitions,
    route_to_leaves,
)
from spinweave.forests.binning import Binning, Block
from spinweave.forests.model import Tree
from spinweave.forests.thresholds import Subset

# Gains within this relative tolerance are tied; prefer the earlier feature, then lower threshold.
TIE_TOLERANCE = 1e-9
# Gains below this fraction of a node's sum of squares are treated as rounding error.
MIN_RELATIVE_GAIN = 1e-12
# Each bin stores the count, sum and sum of squares of its labels, as doubles.
N_MOMENTS = 3
BYTES_PER_BIN = 8 * N_MOMENTS
# Every task shuffles a full set of histograms, so above this size coalesce to one task per core.
LARGE_PASS_BYTES = 8 * 2**20

_HISTOGRAMS_SCHEMA = "tree bigint, source bigint, moments binary"
_SPLITS_SCHEMA = (
    "tree bigint, leaf bigint, candidate bigint, bin bigint, moments array<double>"
)


@dataclass(frozen=True)
class TreeFrontier:
    """A partially grown tree, with the same number of candidate features per splittable leaf."""

    nodes: Tree
    candidates: Mapping[int, Sequence[str]]
    label: str
    group: int
    seed: int
    tree_no: int

    @property
    def n_histograms(self) -> int:
        return sum(map(len, self.candidates.values()))


def find_splits(
    blocks: DataFrame, binning: Binning, trees: Sequence[TreeFrontier]
) -> list[dict]:
    """Return the best split record for each frontier `leaf` that has at least one in-bag row.

    `tree` is an index into `trees`. `candidate` and `bin` identify the split, or are -1 if no split
    has enough gain. `moments` holds the count, sum and sum of squares of the residuals (label minus
    the leaf's current value) for the left child, then the right child.
    """
    leaves = [list(tree.candidates) for tree in trees]
    n_bytes = sum(tree.n_histograms for tree in trees) * binning.n_bins * BYTES_PER_BIN
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        (
            blocks.coalesce(n_cores)
            if n_bytes > LARGE_PASS_BYTES
            else limit_partitions(blocks)
        )
        .mapInArrow(partial(_count_partition, binning, trees), _HISTOGRAMS_SCHEMA)
        .repartition("tree")
        .sortWithinPartitions("tree", "source")
        .mapInArrow(partial(_choose_splits, leaves, binning.n_bins), _SPLITS_SCHEMA)
        .toArrow()
        .to_pylist()
    )


def _count_partition(
    binning: Binning, trees: Sequence[TreeFrontier], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    binned_trees = [
        replace(
            tree, nodes=binning.on_own_bins(tree.nodes, Subset(tree.group, tree.label))
        )
        for tree in trees
    ]
    totals: dict[int, np.ndarray] = {}
    for block in binning.unpack(batches):
        # Partial sums are merged in `source` order. A row key is stable, unlike a partition id.
        sort_key = int(block.keys[-1])
        for index, histograms in _build_block_histograms(block, binning, binned_trees):
            totals[index] = totals.get(index, 0) + histograms
    for index, histograms in totals.items():
        yield pa.record_batch(
            dict(tree=[index], source=[sort_key], moments=[histograms.tobytes()])
        )


def _build_block_histograms(
    block: Block, binning: Binning, trees: Sequence[TreeFrontier]
) -> Iterator[tuple[int, np.ndarray]]:
    get_sample_counts = cache(
        lambda *args: bootstrap_counts(block.keys, *args).astype(np.uint8)
    )
    has_label = cache(lambda label: ~np.isnan(block.labels[label]))
    get_bins = cache(partial(binning.own_bins, block))
    for index, tree in enumerate(trees):
        if tree.group != block.group or not has_label(tree.label).any():
            continue
        counts, bins = get_sample_counts(tree.seed, tree.tree_no), get_bins(tree.label)
        in_bag_indices = np.flatnonzero((counts > 0) & has_label(tree.label))
        indices_by_leaf = dict(route_to_leaves(tree.nodes, bins, in_bag_indices))
        histograms = []
        for leaf, candidates in tree.candidates.items():
            row_indices = indices_by_leaf.get(leaf, np.empty(0, int))
            columns = [bins[name].take(row_indices) for name in candidates]
            weights = counts.take(row_indices).astype(float)
            residuals = (
                block.labels[tree.label].take(row_indices) - tree.nodes[leaf].value
            )
            histograms.append(
                _moments_by_bin(columns, weights, residuals, binning.n_bins)
            )
        yield index, np.concatenate(histograms, axis=None)


def _moments_by_bin(
    columns: Sequence[np.ndarray],
    weights: np.ndarray,
    residuals: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    weighted_residuals = weights * residuals
    terms = (weights, weighted_residuals, weighted_residuals * residuals)
    moments = np.empty((N_MOMENTS, len(columns), n_bins))
    for feature_idx, column in enumerate(columns):
        bin_indices = column.astype(np.intp)
        for moment_idx, term in enumerate(terms):
            moments[moment_idx, feature_idx] = np.bincount(bin_indices, term, n_bins)
    return moments


def _choose_splits(
    leaves: Sequence[Sequence[int]], n_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for tree_idx, tree_rows in groupby(rows, itemgetter("tree")):
        total = sum(np.frombuffer(row["moments"]) for row in tree_rows)
        histograms = total.reshape(len(leaves[tree_idx]), N_MOMENTS, -1, n_bins)
        splits = [
            {"tree": tree_idx, "leaf": leaf, **_find_best_split(histogram)}
            for leaf, histogram in zip(leaves[tree_idx], histograms, strict=True)
            if histogram[0, 0].any()
        ]
        if splits:
            yield pa.RecordBatch.from_pylist(splits)


def _find_best_split(histogram: np.ndarray) -> dict:
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    parent = left[:, 0, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            / parent[0]
            * (left[1] / left[0] - right[1] / right[0]) ** 2
        )
    gains = np.where((left[0] > 0) & (right[0] > 0), gains, 0)
    if not gains.max() > MIN_RELATIVE_GAIN * parent[2]:
        return {"candidate": -1, "bin": -1, "moments": [*parent, 0.0, 0.0, 0.0]}
    best_idx = np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))
    candidate, last_left_bin = divmod(int(best_idx), gains.shape[1])
    moments = [*left[:, candidate, last_left_bin], *right[:, candidate, last_left_bin]]
    # Place the threshold in the middle of any empty bins between the left and right children.
    n_empty = int(
        (
            left[0, candidate, last_left_bin + 1 :] == left[0, candidate, last_left_bin]
        ).sum()
    )
    return {
        "candidate": candidate,
        "bin": last_left_bin + n_empty // 2,
        "moments": moments,
    }

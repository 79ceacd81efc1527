"""Discretise features into bin indices so trees can be trained without rescanning the wide table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinweave.forests.batches import GROUP, ROW_KEY, blocks_by_group, finite_values
from spinweave.forests.model import Tree
from spinweave.forests.thresholds import Subset, Thresholds
from spinweave.functions.numeric import quoted

_BLOCKS = "group bigint, keys binary, labels binary, bins binary"
# Rows aggregated into histograms at a time, sized so even deep leaves have far more rows than bins.
COUNTED_ROWS = 200_000


class Block(NamedTuple):
    """Binned rows from one group. `bins` has one row per feature, in `Binning.shared` order."""

    group: int
    keys: np.ndarray
    labels: Mapping[str, np.ndarray]
    bins: np.ndarray

    @classmethod
    def join(cls, blocks: Sequence[Block]) -> Block:
        groups, keys, labels, bins = zip(*blocks, strict=True)
        all_labels = {
            name: np.concatenate([chunk[name] for chunk in labels])
            for name in labels[0]
        }
        return cls(groups[0], np.concatenate(keys), all_labels, np.hstack(bins))


class Binning:
    """Packs rows into blocks of bin indices and unpacks them, both on the executors.

    Each row is stored once, binned by `shared`: the union of thresholds over its group's subsets.
    """

    def __init__(self, thresholds: Mapping[Subset, Thresholds], n_bins: int) -> None:
        self.thresholds, self.n_bins = thresholds, n_bins
        self.labels = sorted({subset.label for subset in thresholds})
        self.shared: dict[int, Thresholds] = defaultdict(dict)
        for (group, _), subset_edges in thresholds.items():
            for name, edges in subset_edges.items():
                self.shared[group][name] = np.union1d(
                    self.shared[group].get(name, []), edges
                )
        self._bin_type = np.min_scalar_type((n_bins - 1) * len(self.labels))

    def pack(self, df: DataFrame) -> DataFrame:
        """Bin `df` and return one row per block. Packing is partition-local, with no shuffle."""
        features = sorted(set().union(*self.shared.values()))
        projected_df = df.selectExpr(
            ROW_KEY, GROUP, *self.labels, *map(quoted, features)
        )
        return projected_df.mapInArrow(self._pack, _BLOCKS)

    def _pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, table in blocks_by_group(batches):
            if group not in self.shared:
                continue
            bins = np.empty((len(self.shared[group]), table.num_rows), self._bin_type)
            for feature_idx, (name, edges) in enumerate(self.shared[group].items()):
                bins[feature_idx] = np.searchsorted(edges, finite_values(table[name]))
            labels = np.stack([finite_values(table[name]) for name in self.labels])
            arrays = {"keys": table[ROW_KEY].to_numpy(), "labels": labels, "bins": bins}
            packed = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch({"group": [group], **packed})

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Decode about `COUNTED_ROWS` rows at a time and yield one merged block per group."""
        buffers: dict[int, list[Block]] = defaultdict(list)
        n_buffered = 0
        for packed in (row for batch in batches for row in batch.to_pylist()):
            group = packed["group"]
            keys = np.frombuffer(packed["keys"], np.int64)
            labels = np.frombuffer(packed["labels"]).reshape(-1, len(keys))
            bins = np.frombuffer(packed["bins"], self._bin_type).reshape(-1, len(keys))
            labels_by_name = dict(zip(self.labels, labels, strict=True))
            buffers[group].append(Block(group, keys, labels_by_name, bins))
            n_buffered += len(keys)
            if n_buffered >= COUNTED_ROWS:
                yield from map(Block.join, buffers.values())
                buffers, n_buffered = defaultdict(list), 0
        yield from map(Block.join, buffers.values())

    def own_bins(self, block: Block, label: str) -> dict[str, np.ndarray]:
        """Remap the block's shared bin indices to the bins for `label`, keyed by feature."""
        subset_edges = self.thresholds[Subset(block.group, label)]
        return {
            col: subset_edges[col]
            .searchsorted(np.append(edges, np.nan))
            .astype(np.uint8)
            .take(bins)
            for (col, edges), bins in zip(self.shared[block.group].items(), block.bins)
            if col in subset_edges
        }

    def on_own_bins(self, tree: Tree, subset: Subset) -> Tree:
        """Return the tree with each threshold replaced by the subset's last left-side bin index."""
        edges = self.thresholds[subset]
        return tree | {
            node_id: node._replace(
                threshold=int(edges[node.feature].searchsorted(node.threshold))
            )
            for node_id, node in tree.items()
            if node.is_split
        }

"""Batch helpers for training and scoring tasks: grouping, bootstrap sampling and leaf routing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinweave.forests.model import ROOT, Tree, child_ids

ROW_KEY = "_row_key"
GROUP = "_group"
# Large enough for vectorisation to be effective even at deep nodes.
BLOCK_ROWS = 30_000

_TASKS_PER_CORE = 4
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(13)])
_POISSON_THRESHOLDS = (_POISSON_CDF * 2.0**64).astype(np.uint64)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap partitions by parallelism, not data size, for passes where each task emits all counts."""
    spark = df.sparkSession
    task_limit = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return df.coalesce(
        max(task_limit, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def blocks_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Buffer about `BLOCK_ROWS` rows at a time and yield a `(group, table)` pair per group."""
    for table in _coalesce_batches(batches):
        groups = table[GROUP].to_numpy()
        for group in np.unique(groups).tolist():
            yield group, table.filter(groups == group)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def splitmix64(keys: np.ndarray, *stream: int) -> np.ndarray:
    """Hash each key to a pseudo-random 64-bit integer with SplitMix64. Streams are independent."""
    state = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state += np.random.SeedSequence(stream).generate_state(1, np.uint64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def bootstrap_counts(row_keys: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap sample count for a tree, derived from the row key.

    Counts are deterministic across partitionings and task retries, and can be recomputed later.
    """
    return np.searchsorted(
        _POISSON_THRESHOLDS, splitmix64(row_keys, seed, tree_no, 0), side="right"
    )


def finite_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to doubles, replacing null and non-finite values with NaN."""
    values = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.nan)


def route_to_leaves(
    tree: Tree,
    columns: Mapping[str, np.ndarray],
    row_indices: np.ndarray,
    node_id: int = ROOT,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through the tree and yield the id and row indices of each non-empty leaf."""
    node = tree[node_id]
    if not len(row_indices):
        return
    if not node.is_split:
        yield node_id, row_indices
        return
    goes_left = columns[node.feature].take(row_indices) <= node.threshold
    left, right = child_ids(node_id)
    yield from route_to_leaves(tree, columns, row_indices.compress(goes_left), left)
    yield from route_to_leaves(tree, columns, row_indices.compress(~goes_left), right)

"""Compute each forest's candidate split thresholds from all of its training rows.

Each task builds a histogram of a feature's values. Doubles with the same leading bits fall into the
same cell, and as few low bits are ignored as needed to cap the number of cells. These histograms
merge exactly for any partitioning. They are merged on the executors, and only the thresholds are
collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinweave.forests.batches import (
    GROUP,
    blocks_by_group,
    finite_values,
    limit_partitions,
)
from spinweave.functions.numeric import quoted

MAX_CELLS = 2048
# A cell with several distinct values and more than this fraction of the rows is rescanned.
DENSE_CELL_FRACTION = 0.25

_CELLS_SCHEMA = "request bigint, ignored_bits bigint, cells binary"
_RESULTS_SCHEMA = "request bigint, range array<double>, points array<double>, crowded array<array<double>>"

# Ascending thresholds by feature. Bin b holds the values in (threshold b - 1, threshold b], and
# the last bin also holds missing values. Only constant features have no thresholds.
Thresholds = dict[str, np.ndarray]


class Subset(NamedTuple):
    """The rows of one group where a given label column is not missing."""

    group: int
    label: str


class LabelRange(NamedTuple):
    """Label bounds and mean. `centre` is exact for few labels and approximate for many."""

    low: float
    high: float
    centre: float

    def clip(self, value: float) -> float:
        return min(max(value, self.low), self.high)


class _ThresholdRequest(NamedTuple):
    """A request for up to `limit` thresholds among a column's values in [`low`, `high`]."""

    subset: Subset
    column: str
    limit: int
    low: float = -np.inf
    high: float = np.inf


class _CellHistogram(NamedTuple):
    """A mergeable histogram. The three rows of `table` hold each cell's min, max and count."""

    ignored_bits: int
    table: np.ndarray

    @classmethod
    def gather(
        cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, ignored_bits: int
    ) -> _CellHistogram:
        bits = low.view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        if len(bit_diffs) >= MAX_CELLS:
            ignored_bits = max(
                ignored_bits,
                int(np.partition(bit_diffs, -MAX_CELLS)[-MAX_CELLS]).bit_length(),
            )
        # Round numbers get their own cells: they are often frequent and would dominate a shared one.
        is_round = bits & (2**ignored_bits - 1) == 0
        starts = np.flatnonzero(
            np.append(True, (bit_diffs >> ignored_bits > 0) | np.diff(is_round))
        )
        merged = (
            low[starts],
            np.maximum.reduceat(high, starts),
            np.add.reduceat(counts, starts),
        )
        return cls(ignored_bits, np.stack(merged))

    def merge(self, other: _CellHistogram) -> _CellHistogram:
        combined = np.hstack([self.table, other.table])
        sorted_cells = combined.take(combined[0].argsort(kind="stable"), axis=1)
        return self.gather(*sorted_cells, max(self.ignored_bits, other.ignored_bits))


def compute_thresholds(
    df: DataFrame, features: Mapping[Subset, Collection[str]], n_bins: int
) -> tuple[dict[Subset, LabelRange], dict[Subset, Thresholds]]:
    """Return the label range and feature thresholds of each non-empty subset.

    Takes one scan, plus another whenever dense cells need to be refined.
    """
    requests = [_ThresholdRequest(subset, subset.label, 0) for subset in features]
    for subset, names in features.items():
        requests += [_ThresholdRequest(subset, name, n_bins - 1) for name in names]
    ranges, thresholds = {}, defaultdict(dict)
    while requests:
        current_requests, requests = requests, []
        for result in _run_threshold_requests(df, current_requests):
            subset, column, *_ = current_requests[result["request"]]
            if column == subset.label:
                ranges[subset] = LabelRange(*result["range"])
                continue
            existing = thresholds[subset].get(column, [])
            thresholds[subset][column] = np.union1d(existing, result["points"])
            for limit, low, high in result["crowded"]:
                requests.append(
                    _ThresholdRequest(subset, column, int(limit), low, high)
                )
    return ranges, dict(thresholds)


def _run_threshold_requests(
    df: DataFrame, requests: Sequence[_ThresholdRequest]
) -> list[dict]:
    columns = {
        name for request in requests for name in (request.column, request.subset.label)
    }
    return (
        limit_partitions(df.selectExpr(GROUP, *map(quoted, sorted(columns))))
        .mapInArrow(partial(_count_cells, requests), _CELLS_SCHEMA)
        .repartition("request")
        .sortWithinPartitions("request")
        .mapInArrow(
            partial(_resolve_requests, [request.limit for request in requests]),
            _RESULTS_SCHEMA,
        )
        .toArrow()
        .to_pylist()
    )


def _count_cells(
    requests: Sequence[_ThresholdRequest], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, _CellHistogram] = {}
    for group, block in blocks_by_group(batches):
        get_sorted_column = cache(partial(_sort_column, block))
        has_label = cache(partial(_is_finite, block))
        for request_id, (subset, column, _, low, high) in enumerate(requests):
            if subset.group != group:
                continue
            order, values = get_sorted_column(column)
            values = values.compress(has_label(subset.label).take(order))
            values = values[
                values.searchsorted(low) : values.searchsorted(high, "right")
            ]
            if len(values):
                cells = _CellHistogram.gather(values, values, np.ones(len(values)), 0)
                totals[request_id] = (
                    totals[request_id].merge(cells) if request_id in totals else cells
                )
    if totals:
        ignored_bits, tables = zip(*totals.values(), strict=True)
        serialized = [table.tobytes() for table in tables]
        yield pa.record_batch(
            dict(request=list(totals), ignored_bits=ignored_bits, cells=serialized)
        )


def _sort_column(block: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values, with missing values as inf and -0.0 as 0.0."""
    values = np.nan_to_num(finite_values(block[column]), nan=np.inf) + 0.0
    order = values.argsort()
    return order, values.take(order)


def _is_finite(block: pa.Table, column: str) -> np.ndarray:
    return ~np.isnan(finite_values(block[column]))


def _resolve_requests(
    limits: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    results = []
    for request_id, request_rows in groupby(rows, itemgetter("request")):
        histograms = (
            _CellHistogram(r["ignored_bits"], np.frombuffer(r["cells"]).reshape(3, -1))
            for r in request_rows
        )
        low, high, counts = reduce(_CellHistogram.merge, histograms).table
        fractions = counts / counts.sum()
        value_range = [low[0], high[-1], (low / 2 + high / 2) @ fractions]
        results.append(
            (
                request_id,
                value_range,
                *_allocate_thresholds(low, high, fractions, limits[request_id]),
            )
        )
    double_list = pa.list_(pa.float64())
    fields = dict(
        request=pa.int64(),
        range=double_list,
        points=double_list,
        crowded=pa.list_(double_list),
    )
    yield pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(fields)))


def _differ_beyond_rounding(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ by more than floating-point rounding error."""
    return ~np.isclose(lower, upper, rtol=1e-12, atol=1e-12)


def _allocate_thresholds(
    low: np.ndarray, high: np.ndarray, fractions: np.ndarray, limit: int
) -> tuple[np.ndarray, list[list[float]]]:
    """Return the thresholds between cells, and each dense cell's remaining budget and range.

    A dense cell's threshold budget is proportional to its row count. Two of those thresholds are
    placed at its boundaries immediately.
    """
    budgets = np.where(
        (fractions > DENSE_CELL_FRACTION) & _differ_beyond_rounding(low, high),
        limit * fractions // 1 - 2,
        0,
    )
    is_dense = budgets > 0
    n_available = limit - int((budgets[is_dense] + 2).sum())

    is_wide_gap = _differ_beyond_rounding(high[:-1], low[1:])
    gaps = np.flatnonzero(is_wide_gap | ~is_wide_gap.any())
    ranks = np.where(is_dense, 0, fractions).cumsum()
    selected = gaps[_choose_gaps(high[gaps], ranks[gaps], ranks[-1], n_available)]
    splits = np.union1d(selected, np.flatnonzero(is_dense[:-1] | is_dense[1:]))
    midpoints = high[splits] / 2 + low[splits + 1] / 2
    thresholds = np.where(midpoints < low[splits + 1], midpoints, high[splits])
    return thresholds, np.column_stack([budgets, low, high])[is_dense].tolist()


def _choose_gaps(
    starts: np.ndarray, ranks: np.ndarray, total: float, limit: int
) -> np.ndarray:
    """Select up to `limit` gaps, given each gap's start value and cumulative row fraction.

    Most are selected by quantile. A quarter are evenly spaced by value to find the empty ranges
    between clusters, which quantiles miss and where the best splits lie. Duplicates are
    redistributed over all gaps so that rare values are separated too.
    """
    if len(starts) <= limit or not limit:
        return np.arange(min(len(starts), limit))
    by_rank = ranks.searchsorted(np.linspace(0, total, limit - limit // 4 + 2)[1:-1])
    # A cell that spans several quantiles gets a threshold on both sides.
    by_rank = (by_rank - np.append(np.diff(by_rank) == 0, False)).clip(
        0, len(starts) - 1
    )
    grid = np.linspace(starts[by_rank[0]], starts[by_rank[-1]], limit // 4)
    selected = np.union1d(by_rank, starts.searchsorted(grid, "right") - 1)
    extra = np.linspace(0, len(starts) - 1, limit - len(selected)).round().astype(int)
    return np.union1d(selected, extra)

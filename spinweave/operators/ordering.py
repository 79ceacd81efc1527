"""Order statistics and row numbering without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.functions.numeric import quoted
from spinweave.operators.columns import with_expressions
from spinweave.operators.joins import lookup, get_max_group_rows
from spinweave.sources.scratch import (
    create_local_table,
    materialize,
    collect_or_materialize,
)

# Cells (histogram bins) per unit of a value's logarithm, at each refinement level. Cells at the
# finest level are too narrow to hold more distinct values than one task can sort.
_RESOLUTIONS = (2**7, 2**19, 2**31, 2**43)
# Shifts the logarithm of even the smallest positive double above 0.
_LOG_OFFSET = 750
_PRECEDING_CELLS_WINDOW = (
    "ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _cell_index(resolution: int) -> Column:
    """Return the log-scale cell index of `value`, which is non-decreasing in `value`."""
    magnitude = (
        f"floor(ln(abs(double(value))) * {resolution}D) + {_LOG_OFFSET * resolution}L"
    )
    return F.expr(f"coalesce(if(value < 0, -1, 1) * ({magnitude}), 0L)")


def _window_sum_sql(
    measure: str, partition_by: Sequence[str], window_frame: str = ""
) -> str:
    window = f"PARTITION BY {', '.join(map(quoted, partition_by))} {window_frame}"
    return f"coalesce(sum({measure}) OVER ({window}), 0)"


def _coarsest_cell_index() -> Column:
    # Spark packs small integer keys into one long, which speeds up the join over the full input.
    return _cell_index(_RESOLUTIONS[0]).cast("int")


def _aggregate_by_cell(
    values: DataFrame, keys: Sequence[str], cell: Column, *extra_aggs: Column
) -> DataFrame:
    base_aggs = (
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return values.groupBy(*keys, cell.alias("cell")).agg(*base_aggs, *extra_aggs)


def count_cells(
    values: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `n`, `low`, `high` and `aggregates` per cell (the first scan of `search_sorted`)."""
    return _aggregate_by_cell(values, keys, _coarsest_cell_index(), *aggregates)


def search_sorted(
    values: DataFrame,
    keys: Sequence[str],
    filter_cells: Callable[[DataFrame], DataFrame],
    sum_cols: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Find the distinct values in each group at which running totals meet a condition.

    `values` must contain the non-null `keys`, a finite numeric `value` and the `sum_cols`. Rows are
    binned into coarse cells, `filter_cells` prunes cells that cannot contain a match, and the rest
    are refined down to individual values. This takes two to five scans, depending on the number of
    rows per cell, and each scan shuffles only aggregates.

    `filter_cells` receives a DataFrame with one row per cell: the keys, the cell's `low` and `high`
    values, and three columns for the row count `n` and for each of `sum_cols`: the total in the
    cell (`n`), in all lower cells of the group (`n_before`) and in the whole group (`n_total`).
    Returns the single-value cells (`low` equals `high`) that pass the filter. Pass a precomputed
    `count_cells` result as `cells` to save a scan.
    """
    measures = ["n", *sum_cols]
    window_cols = [
        f"{measure}_{suffix}" for measure in measures for suffix in ("before", "total")
    ]
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]

    def refine_cells(parents: DataFrame, parent: Column, cell: Column) -> DataFrame:
        parent_keys = [*keys, "parent"]
        matched_df = lookup(
            values.withColumn("parent", parent), parents, parent_keys, "inner"
        )
        child_cells = _aggregate_by_cell(
            matched_df, [*parent_keys, *window_cols], cell, *sum_exprs
        )
        running_totals = {
            f"{name}_before": f"{name}_before + {_window_sum_sql(name, parent_keys, _PRECEDING_CELLS_WINDOW)}"
            for name in measures
        }
        return filter_cells(with_expressions(child_cells, running_totals))

    exact_value = F.col("value")
    levels = [_coarsest_cell_index(), *map(_cell_index, _RESOLUTIONS[1:]), exact_value]
    is_oversized = F.expr(f"n > {get_max_group_rows(values)} AND low < high").alias(
        "crowded"
    )
    window_exprs = {
        f"{name}_before": _window_sum_sql(name, keys, _PRECEDING_CELLS_WINDOW)
        for name in measures
    }
    window_exprs |= {f"{name}_total": _window_sum_sql(name, keys) for name in measures}
    cells = count_cells(values, keys, *sum_exprs) if cells is None else cells
    candidates = filter_cells(with_expressions(cells, window_exprs))
    for coarse, fine in pairwise(levels):
        parents = collect_or_materialize(
            candidates.select(
                *keys, F.col("cell").alias("parent"), *window_cols, is_oversized
            )
        )
        if parents.where("crowded").isEmpty():
            return refine_cells(parents, coarse, exact_value)
        candidates = refine_cells(parents, coarse, fine)
    return candidates


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers ordered by `order_by`, which must uniquely identify each row.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the
    preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    ranges = sorted(
        materialized_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in ranges), initial=0)
    offsets_df = create_local_table(
        df.sparkSession,
        [
            (range_id, start - min_id)
            for (range_id, min_id, _), start in zip(ranges, starts)
        ],
        "_range int, _shift bigint",
    )
    joined_df = lookup(materialized_df, offsets_df, ["_range"])
    return joined_df.select(*df.columns, F.expr("_serial + _shift").alias(output_col))

"""Add group-level aggregates to each row, with differences and ratios to the row's own value."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.functions.numeric import difference_sql, finite_sql, quoted, ratio_sql
from spinweave.operators.columns import with_expressions
from spinweave.operators.joins import (
    TASK_COLUMN,
    GroupPartitioner,
    Join,
    lookup,
    get_max_group_rows,
)
from spinweave.session import run_concurrently
from spinweave.sources.scratch import materialize, collect_or_materialize

AGGREGATES = {
    "count": "count",
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
}
CONTRASTS = {"diff": difference_sql, "div": ratio_sql}
# Limit on rows times output columns per task. Each chained sort buffers all of the task's rows.
MAX_TASK_VALUES = 12_000_000


@dataclass(frozen=True)
class GroupStatistic:
    """An `aggregate` of `value`, grouped by the `by` columns within each unit (parent group).

    Each contrast adds a column: `<name>_diff` is the statistic minus the row's own value, and
    `<name>_div` is the statistic divided by that value.
    """

    name: str
    by: tuple[str, ...]
    aggregate: str
    value: str
    contrasts: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.name, *(f"{self.name}_{contrast}" for contrast in self.contrasts))


@dataclass(frozen=True)
class DetailJoin:
    """An enrichment join with a `table` that has one or more of the input's unit key columns.

    `attach(rows, table, join)` returns the same rows with additional columns. It must use the
    supplied `join` function, with join keys that include those unit key columns.
    """

    table: DataFrame
    attach: Callable[[DataFrame, DataFrame, Join], DataFrame]


_Aggregates = dict[tuple[str, ...], dict[str, str]]


def add_group_statistics(
    df: DataFrame,
    unit_keys: Sequence[str],
    statistics: Sequence[GroupStatistic],
    row_key: str,
    details: DetailJoin | None = None,
) -> DataFrame:
    """Append each statistic, computed over the entire group including the current row.

    Groups are nested within the units identified by `unit_keys`, which must be non-null. Non-finite
    values are ignored, and a row with a null `by` column belongs to no group. Aggregating in
    `row_key` order keeps floating-point rounding independent of input order and partitioning.

    Units that fit in one task share a single shuffle for the `details` joins and all window
    functions. Larger units are never moved to one partition: their groups use partial aggregation
    and are joined back, with a task count that scales with the row count.
    """
    enriched_df = details.attach(df, details.table, lookup) if details else df
    dtypes = dict(enriched_df.dtypes)
    finite_aliases = {
        statistic.value: f"_finite_{statistic.value}"
        for statistic in statistics
        if dtypes[statistic.value] in ("float", "double")
    }
    finite_exprs = {
        alias: finite_sql(quoted(name)) for name, alias in finite_aliases.items()
    }

    aggregates: _Aggregates = {}
    output_exprs = [quoted(name) for name in enriched_df.columns]
    for statistic in statistics:
        value = quoted(finite_aliases.get(statistic.value, statistic.value))
        agg_sql = f"{AGGREGATES[statistic.aggregate]}({value})"
        aggregates.setdefault(statistic.by, {})[statistic.name] = agg_sql
        name, *contrast_names = map(quoted, statistic.columns)
        output_exprs.append(name)
        for contrast, alias in zip(statistic.contrasts, contrast_names, strict=True):
            output_exprs.append(f"{CONTRASTS[contrast](name, value)} AS {alias}")

    tables = [df, details.table] if details else [df]
    shared_keys = [name for name in unit_keys if name in tables[-1].columns]
    partitioner = GroupPartitioner.fit(
        tables, shared_keys, MAX_TASK_VALUES // len(output_exprs)
    )
    # If the entire detail table fits in one task, let Spark broadcast it.
    if details and partitioner.n_rows[-1] > get_max_group_rows(df):
        table = partitioner.spread(details.table)
        regular_df = details.attach(partitioner.ordinary(df), table, partitioner.lookup)
    else:
        regular_df = partitioner.ordinary(enriched_df)
    result = _add_statistics_with_windows(
        with_expressions(regular_df, finite_exprs), unit_keys, aggregates, row_key
    )
    if partitioner.large is not None:
        subsets = [partitioner.oversized(table) for table in tables]
        oversized_df = (
            details.attach(*subsets, partitioner.lookup_oversized)
            if details
            else subsets[0]
        )
        materialized_df = materialize(with_expressions(oversized_df, finite_exprs))
        result = result.unionByName(
            _add_statistics_with_joins(
                materialized_df, unit_keys, aggregates, partitioner.lookup_oversized
            )
        )
    return result.selectExpr(*output_exprs)


def _add_statistics_with_windows(
    df: DataFrame, unit_keys: Sequence[str], aggregates: _Aggregates, row_key: str
) -> DataFrame:
    # Reverse order puts each grouping right after those it is a prefix of, so it reuses their sort.
    groupings = sorted(aggregates, reverse=True)
    # A leading hash lets the sorts compare numbers instead of strings with long common prefixes.
    sort_keys = ["_unit_hash", TASK_COLUMN, *unit_keys]
    windows = {}
    for by in groupings:
        partition_sql = ", ".join(map(quoted, (*sort_keys, *by)))
        in_group = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in by) or "true"
        for name, agg_sql in aggregates[by].items():
            windows[name] = (
                f"if({in_group}, {agg_sql} OVER (PARTITION BY {partition_sql}), NULL)"
            )
    hashed_df = df.withColumn("_unit_hash", F.xxhash64(*unit_keys))
    sorted_df = hashed_df.sortWithinPartitions(*sort_keys, *groupings[0], row_key)
    return with_expressions(sorted_df, windows).drop("_unit_hash", TASK_COLUMN)


def _add_statistics_with_joins(
    df: DataFrame, unit_keys: Sequence[str], aggregates: _Aggregates, join: Join
) -> DataFrame:
    def aggregate_by(by: tuple[str, ...]) -> DataFrame:
        agg_exprs = [
            F.expr(agg_sql).alias(name) for name, agg_sql in aggregates[by].items()
        ]
        return collect_or_materialize(df.groupBy(*unit_keys, *by).agg(*agg_exprs))

    agg_dfs = run_concurrently(
        df.sparkSession, *(partial(aggregate_by, by) for by in aggregates)
    )
    result = df
    # Run joins that may shuffle first, while the rows are still narrow.
    for by, agg_df in sorted(
        zip(aggregates, agg_dfs, strict=True), key=lambda x: x[1].isLocal()
    ):
        result = join(result, agg_df, [*unit_keys, *by])
    return result

"""Exact and approximate quantiles per group."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.functions.numeric import double_sql
from spinweave.operators.ordering import search_sorted

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
DEFAULT_RANK_ERROR = 0.0005


def contains_rank_sql(rank: str) -> str:
    """Return a SQL predicate for whether a `search_sorted` cell contains the zero-based `rank`."""
    return f"({rank} >= n_before AND {rank} < n_before + n)"


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    cells: DataFrame | None = None,
) -> DataFrame:
    """Compute `n_values` and a named quantile of `value` per fraction, grouped by non-null `keys`.

    The quantile for p is the value at position p * (n_values - 1), interpolated linearly between
    adjacent values. Nulls are ignored. Unlike Spark's `percentile`, this does not buffer an entire
    group in one task. See `search_sorted` for `cells`.
    """
    positions = {
        name: f"({double_sql(p)} * (n_total - 1))" for name, p in fractions.items()
    }
    rank_conditions = {
        name: [
            contains_rank_sql(f"{round_func}{position}")
            for round_func in ("floor", "ceil")
        ]
        for name, position in positions.items()
    }
    predicate = " OR ".join(
        condition for pair in rank_conditions.values() for condition in pair
    )
    non_null_df = values.where("value IS NOT NULL")
    matches = search_sorted(
        non_null_df, keys, lambda df: df.where(predicate), cells=cells
    )

    aggs = []
    for name, position in positions.items():
        lower, upper = (
            f"max(if({condition}, low, NULL))" for condition in rank_conditions[name]
        )
        interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"
        aggs.append(F.expr(interpolated).alias(name))
    return (
        matches.groupBy(*keys, "n_total")
        .agg(*aggs)
        .withColumnRenamed("n_total", "n_values")
    )


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Approximate `exact_quantiles` in one scan, returning input values near the target ranks."""
    estimates_df = approx_percentiles(
        values, keys, list(fractions.values()), rank_error
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(fractions)
    ]
    return estimates_df.selectExpr(*keys, "n_values", *quantile_exprs)


def approx_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute `n_values` and an `estimates` array per group, with ranks within `rank_error`."""
    fractions_sql = ", ".join(map(double_sql, fractions))
    approx_sql = (
        f"percentile_approx(value, array({fractions_sql}), {math.ceil(1 / rank_error)})"
    )
    grouped = values.where("value IS NOT NULL").groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("n_values"), F.expr(approx_sql).alias("estimates")
    )

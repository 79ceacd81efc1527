"""Column profiling: moments, quartiles, histograms, correlations, and null and distinct counts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.functions.numeric import finite, finite_sql, quoted
from spinweave.operators.columns import melt, with_expressions
from spinweave.operators.joins import lookup
from spinweave.operators.ordering import count_cells
from spinweave.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from spinweave.session import run_concurrently
from spinweave.sources.scratch import cached, create_local_table


@dataclass(frozen=True)
class Summary:
    """The count, range and moments of one column's finite values."""

    n_rows: int = 0
    n_values: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    variance: float | None = None

    @property
    def n_missing(self) -> int:
        return self.n_rows - self.n_values

    @property
    def varies(self) -> bool:
        return self.minimum != self.maximum

    @property
    def std(self) -> float | None:
        """The population standard deviation, exactly 0 for a constant column."""
        if not self.n_values:
            return None
        return math.sqrt(self.variance) if self.varies else 0.0

    @property
    def sample_std(self) -> float | None:
        if self.n_values < 2:
            return None
        return self.std * math.sqrt(self.n_values / (self.n_values - 1))

    def after_filling(self, fill_value: float | None) -> Summary:
        """Return the summary after imputing missing values with `fill_value`, without a rescan."""
        if fill_value is None or not self.n_missing:
            return self
        if not self.n_values:
            return Summary(
                self.n_rows, self.n_rows, fill_value, fill_value, fill_value, 0.0
            )
        missing_fraction = self.n_missing / self.n_rows
        delta = fill_value - self.mean
        return Summary(
            self.n_rows,
            self.n_rows,
            min(self.minimum, fill_value),
            max(self.maximum, fill_value),
            self.mean + missing_fraction * delta,
            (1 - missing_fraction) * (self.variance + missing_fraction * delta * delta),
        )


Summaries = Mapping[str, Summary]


def summarize_by(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[Any, Summaries]:
    """Summarize `columns` in one scan, grouped by a low-cardinality column `by`, such as the split.

    Looking up a group with no rows in the result returns empty summaries.
    """
    agg_funcs = (F.count, F.min, F.max, F.avg, F.var_pop)
    stats_df = (
        melt(df, columns, [by])
        .groupBy(by, "position")
        .agg(F.count("*"), *(agg_func("value") for agg_func in agg_funcs))
    )
    summaries = defaultdict(lambda: dict.fromkeys(columns, Summary()))
    for group, position, *stats in stats_df.collect():
        summaries[group][columns[position]] = Summary(*stats)
    return summaries


def summarize(df: DataFrame, columns: Sequence[str]) -> Summaries:
    """Summarize `columns` in one scan."""
    return summarize_by(df.withColumn("_all", F.lit(True)), columns, "_all")[True]


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    exact: bool = True,
) -> dict[str, dict[str, float | None]]:
    """Compute named quantiles of each column's finite values. They are None if it has none."""
    quantile_func = exact_quantiles if exact else approx_quantiles
    result = {name: dict.fromkeys(fractions) for name in columns}
    for row in quantile_func(melt(df, columns), ["position"], fractions).collect():
        result[columns[row.position]] = {name: row[name] for name in fractions}
    return result


def describe(df: DataFrame, summaries: Summaries, exact: bool = True) -> DataFrame:
    """Return one row per column, combining precomputed `summaries` with quartiles from `df`."""
    quartiles = column_quantiles(df, list(summaries), QUARTILES, exact)
    return _build_summary_table(df.sparkSession, summaries, quartiles)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `describe`, but compute the summaries during the first quartile scan."""
    values = melt(df, columns).where("value IS NOT NULL")
    keys = ["position"]
    moments = (F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    mean_sql = "sum(n * mean) OVER (PARTITION BY position) / sum(n) OVER (PARTITION BY position)"
    variance_sql = "sum(n * (variance + pow(mean - overall, 2))) / sum(n)"
    agg_exprs = map(
        F.expr, ("sum(n)", "min(low)", "max(high)", "first(overall)", variance_sql)
    )
    with cached(count_cells(values, keys, *moments)) as cells:
        stats_rows, quartile_rows = run_concurrently(
            df.sparkSession,
            cells.withColumn("overall", F.expr(mean_sql))
            .groupBy(keys)
            .agg(*agg_exprs)
            .collect,
            lambda: exact_quantiles(values, keys, QUARTILES, cells).collect(),
        )
    summaries = dict.fromkeys(columns, Summary())
    summaries |= {
        columns[position]: Summary(n, n, *stats) for position, n, *stats in stats_rows
    }
    quartiles = {columns[row.position]: row.asDict() for row in quartile_rows}
    return _build_summary_table(df.sparkSession, summaries, quartiles)


def _build_summary_table(
    spark: SparkSession,
    summaries: Summaries,
    quartiles: Mapping[str, Mapping[str, float | None]],
) -> DataFrame:
    rows = []
    for name, summary in summaries.items():
        quantiles = (
            summary.minimum,
            *map(quartiles.get(name, {}).get, QUARTILES),
            summary.maximum,
        )
        rows.append(
            (name, summary.n_values, summary.mean, summary.sample_std, *quantiles)
        )
    return create_local_table(
        spark,
        rows,
        "feature string, n_values bigint, mean double, std double, min_value double, "
        "q1 double, median double, q3 double, max_value double",
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins.

    The last bin includes the maximum. A constant column's range is widened by 0.5 on both sides.
    """
    ranges = []
    for position, (name, summary) in enumerate(summarize(df, columns).items()):
        if summary.n_values:
            margin = 0.0 if summary.varies else 0.5
            ranges.append(
                (position, name, summary.minimum - margin, summary.maximum + margin)
            )
    bounds = create_local_table(
        df.sparkSession,
        ranges,
        "position int, column_name string, low double, high double",
    )
    values = lookup(
        melt(df, columns).where("value IS NOT NULL"), bounds, ["position"], "inner"
    )
    bin_index = (
        f"least(floor(try_divide(value - low, high - low) * {n_bins}), {n_bins - 1})"
    )
    binned_df = values.selectExpr("position", f"int({bin_index}) AS bin", "1 AS n")
    all_bins = bounds.selectExpr(
        "position", f"explode(sequence(0, {n_bins - 1})) AS bin", "0 AS n"
    )
    counts = (
        binned_df.union(all_bins)
        .groupBy("position", "bin")
        .agg(F.sum("n").alias("n_values"))
    )
    return lookup(counts, bounds, ["position"]).selectExpr(
        "column_name",
        "bin",
        f"low + bin * (high - low) / {n_bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {n_bins} AS upper_edge",
        "n_values",
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of every feature with every target in one scan.

    Each correlation uses the rows where both values are finite, and is null if either column is
    constant over those rows.
    """
    cleaned_df = with_expressions(
        df, {name: finite_sql(quoted(name)) for name in targets}
    )
    agg_exprs = []
    for target in map(quoted, targets):
        x = f"if({target} IS NULL, NULL, value)"
        y = f"if(value IS NULL, NULL, {target})"
        pearson = (
            f"try_divide(covar_pop(value, {target}), stddev_pop({x}) * stddev_pop({y}))"
        )
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        agg_exprs.append(
            F.expr(f"struct(count({x}), if({both_vary}, {pearson}, NULL))")
        )
    stats_df = melt(cleaned_df, features, targets).groupBy("position").agg(*agg_exprs)
    correlations = {
        (features[position], target): (n_pairs, r and min(max(r, -1.0), 1.0))
        for position, *target_stats in stats_df.collect()
        for target, (n_pairs, r) in zip(targets, target_stats, strict=True)
    }
    return create_local_table(
        df.sparkSession,
        [
            (*pair, *correlations.get(pair, (0, None)))
            for pair in product(features, targets)
        ],
        "feature string, target string, n_pairs bigint, correlation double",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, non-finite and exact distinct counts for every column of each table."""
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        struct_exprs = []
        for position, (name, data_type) in enumerate(df.dtypes, start=1):
            # Each struct has both a numeric and a text field so that all tables share one shuffle.
            is_float = data_type in ("float", "double")
            number_sql, text_sql = (
                (quoted(name), "NULL") if is_float else ("NULL", quoted(name))
            )
            struct_exprs.append(
                f"named_struct('column_no', {len(column_metadata)}, "
                f"'number', double({number_sql}), 'text', string({text_sql}))"
            )
            column_metadata.append((table_name, name, position, data_type))
        unpivoted_dfs.append(df.selectExpr(f"inline(array({', '.join(struct_exprs)}))"))

    values = reduce(DataFrame.union, unpivoted_dfs)
    is_null = F.col("number").isNull() & F.col("text").isNull()
    is_valid = finite("number").isNotNull() | F.col("text").isNotNull()
    counts_df = (
        values.groupBy("column_no", "number", "text")
        .agg(F.count("*").alias("n"))
        .groupBy("column_no")
        .agg(
            F.sum("n"),
            F.sum(F.col("n") * is_null.cast("int")),
            F.sum(F.col("n") * (~is_null & ~is_valid).cast("int")),
            F.count_if(is_valid),
        )
    )
    counts = {column_no: stats for column_no, *stats in counts_df.collect()}
    return create_local_table(
        values.sparkSession,
        [
            (*column, *counts.get(i, (0, 0, 0, 0)))
            for i, column in enumerate(column_metadata)
        ],
        "table_name string, column_name string, position int, data_type string, "
        "n_rows bigint, n_null bigint, n_nonfinite bigint, n_distinct bigint",
    )

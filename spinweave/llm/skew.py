"""Skew-tolerant joins and running totals for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinweave.sources.scratch import materialize, max_local_rows


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join `df` to a narrow, materialized lookup table with one row per join key.

    `count_col` is the column of `lookup_df` that holds each key's row count in `df`. With K set by
    `spinweave.maxLocalRows`, fewer than K keys can each hold more than 1/K of the rows. These hot
    keys use a broadcast join, so only rows with the remaining keys are shuffled.
    """
    broadcast_limit = max_local_rows(df.sparkSession)
    n_keys, total_rows = lookup_df.agg(F.count("*"), F.sum(count_col)).first()
    if n_keys <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), key)
    hot_keys_df = F.broadcast(
        lookup_df.where(F.col(count_col) > total_rows // broadcast_limit)
    )
    non_skewed_df = df.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    return df.join(hot_keys_df, key).unionByName(non_skewed_df)


def first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return each key's first row by `order_by`. Spark prunes the rest per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of the same group.

    Group keys must be non-null, and `order_cols` must have no ties within a group. Rows are range
    partitioned about evenly, so a large group spans many partitions. Each partition is summed
    independently and offset by the totals of the preceding ones. The partitioned data is
    materialized because the sampled range boundaries are nondeterministic.
    """

    def exclusive_sum(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    range_keys = [*group_cols, "_range"]
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    ranges_df = materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))
    totals_df = ranges_df.groupBy(*range_keys).agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        *range_keys,
        exclusive_sum(F.col("_total"), group_cols, ["_range"]).alias("_shift"),
    )
    prefix_sum = F.col("_shift") + exclusive_sum(value, range_keys, order_cols)
    return ranges_df.join(offsets_df, range_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )

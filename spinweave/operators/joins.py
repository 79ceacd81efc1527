"""Joins, partitioning and deduplication that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.functions.numeric import quoted
from spinweave.sources.scratch import materialize, collect_or_materialize

MAX_GROUP_ROWS_SETTING = "spinweave.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Smaller tasks are not worth the overhead; larger ones would spill even with narrow rows.
MIN_TASK_ROWS = 8_000
MAX_TASK_ROWS = 2_000_000
# Maximum build-side rows per task in a hash join, since the hash table cannot spill.
MAX_HASHED_ROWS = 250_000
TASK_COLUMN = "_task"

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group allowed in a single task."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key. Null keys never match.

    A local table, such as one returned by `collect_or_materialize` after its size check, is
    broadcast. Otherwise Spark chooses the strategy, and a key hash is prepended to the join keys so
    that a sort-merge join compares numbers instead of strings with long common prefixes. The hash
    also forces a separate shuffle of an aggregated `table`, without which adaptive query execution
    will not split a skewed partition of `rows`.
    """
    if table.isLocal():
        joined_df = rows.join(F.broadcast(table), list(keys), how)
    else:
        dtypes = dict(rows.dtypes)
        typed_keys = ", ".join(
            f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys
        )
        left, right = (
            df.selectExpr("*", f"xxhash64({typed_keys}) AS _key_hash")
            for df in (rows, table)
        )
        joined_df = left.join(right, ["_key_hash", *keys], how)
    left_cols = rows.columns
    new_cols = [
        name
        for name in joined_df.columns
        if name not in left_cols and name != "_key_hash"
    ]
    return joined_df.selectExpr(*map(quoted, left_cols + new_cols))


def partitioned_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Run `lookup` in at least `n_tasks` tasks, regardless of the shuffle partition setting.

    Spark cannot split these tasks, so this falls back to `lookup` if a hot key would overload one.
    """
    if n_tasks == 1 or table.isLocal():
        return lookup(rows, table, keys)
    n_tasks = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    task_id = _task_id_for_keys(rows, keys, n_tasks)
    if _has_skewed_task(rows.select(task_id.alias(TASK_COLUMN)), n_tasks):
        return lookup(rows, table, keys)
    join_inputs = (
        df.withColumn(TASK_COLUMN, task_id).repartitionById(n_tasks, TASK_COLUMN)
        for df in (rows, table)
    )
    return lookup(*join_inputs, [TASK_COLUMN, *keys]).drop(TASK_COLUMN)


def _task_id_for_keys(rows: DataFrame, keys: Sequence[str], n_tasks: int) -> Column:
    """Hash `keys` to a task ID, casting to their types in `rows` so IDs match across tables."""
    typed_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return F.pmod(F.hash(*typed_keys), F.lit(n_tasks))


def _has_skewed_task(task_ids_df: DataFrame, n_tasks: int) -> bool:
    """Return whether any task's row count exceeds the mean by more than the group row limit."""
    task_counts = task_ids_df.groupBy(TASK_COLUMN).count()
    excess_rows = task_counts.agg(F.max("count") - F.sum("count") / n_tasks).first()[0]
    return excess_rows is not None and excess_rows > get_max_group_rows(task_ids_df)


def lookup_distinct(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `table` by key and run `lookup`. Its rows with equal keys must be identical."""
    return lookup(rows, table.dropDuplicates(list(keys)), keys)


def lookup_distinct_in_tasks(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `lookup_distinct`, but count `table` first and scale the task count to its size.

    Deduplication and the join share one shuffle, and `rows` is not sorted. Spark cannot split these
    tasks, so this falls back to `lookup_distinct` if a hot key would overload one.
    """
    n_rows = table.count()
    if n_rows <= MAX_HASHED_ROWS:
        return lookup_distinct(rows, table, keys)
    n_tasks = max(
        n_rows // MAX_HASHED_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    task_id = F.pmod(F.hash(*keys), F.lit(n_tasks)).alias(TASK_COLUMN)
    if _has_skewed_task(rows.select(task_id).union(table.select(task_id)), n_tasks):
        return lookup_distinct(rows, table, keys)
    deduplicated_df = table.repartition(n_tasks, *keys).dropDuplicates(list(keys))
    joined_df = rows.join(deduplicated_df.hint("shuffle_hash"), list(keys), "left")
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys(rows.columns + table.columns))
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Join two DataFrames of about `n_rows` rows each on unique keys, sizing tasks by row count."""
    n_tasks = max(
        n_rows // MAX_HASHED_ROWS + 1, left.sparkSession.sparkContext.defaultParallelism
    )
    left, right = (df.repartition(n_tasks, *keys) for df in (left, right))
    return left.join(right.hint("shuffle_hash"), list(keys))


@dataclass(frozen=True)
class GroupPartitioner:
    """Co-partitions several tables by group key so that all their joins share one shuffle.

    `n_rows` holds each table's row count. `large` holds the keys of groups that are excluded
    because they are too large for one task in at least one table, or None if there are no such
    groups. `n_oversized_tasks` is the number of tasks needed for their rows.
    """

    keys: Sequence[str]
    n_rows: Sequence[int]
    n_tasks: int
    task: Column
    large: DataFrame | None
    n_oversized_tasks: int

    @classmethod
    def fit(
        cls,
        dfs: Sequence[DataFrame],
        keys: Sequence[str],
        task_rows: int = MAX_TASK_ROWS,
    ) -> GroupPartitioner:
        """Count rows per group and size tasks to at most about `task_rows` rows per DataFrame.

        Spark would size tasks by their bytes before the rows are widened, and would never create
        more tasks than the configured number of shuffle partitions.
        """
        spark = dfs[0].sparkSession
        count_cols = [f"_n_rows_{i}" for i in range(len(dfs))]
        tagged_dfs = (
            df.select(*keys, F.lit(i).alias("_frame")) for i, df in enumerate(dfs)
        )
        count_exprs = (
            F.count_if(F.col("_frame") == i).alias(c) for i, c in enumerate(count_cols)
        )
        group_sizes = (
            reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*count_exprs)
        )
        group_sizes = group_sizes.withColumn("_size", F.array_max(F.array(*count_cols)))
        # Roll up regular-sized groups under a null key so that one small result holds all totals.
        exceeds_limit = F.col("_size") > get_max_group_rows(group_sizes)
        rollup_keys = [F.when(exceeds_limit, F.col(key)).alias(key) for key in keys]
        sums = [F.sum(name).alias(name) for name in ("_size", *count_cols)]
        totals = collect_or_materialize(group_sizes.groupBy(*rollup_keys).agg(*sums))
        is_large = F.col(keys[0]).isNotNull()
        flagged = totals.withColumn("is_large", is_large)
        stats = (
            flagged if totals.isLocal() else flagged.groupBy("is_large").agg(*sums)
        ).collect()

        n_regular = sum(row["_size"] for row in stats if not row.is_large)
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = max(
            2, n_regular // task_rows + 1, min(n_regular // MIN_TASK_ROWS, parallelism)
        )
        task_id = _task_id_for_keys(dfs[0], keys, n_tasks)
        large = (
            totals.where(is_large).select(*keys)
            if any(row.is_large for row in stats)
            else None
        )
        if large is not None and totals.isLocal():
            large = spark.createDataFrame(large.toArrow())
        n_rows = [sum(row[name] for row in stats) for name in count_cols]
        n_oversized = sum(row["_size"] for row in stats if row.is_large)
        return cls(keys, n_rows, n_tasks, task_id, large, n_oversized // task_rows + 1)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return rows of regular-sized groups, partitioned by a task ID added as `TASK_COLUMN`."""
        rows = self._placed(df)
        # A join with additional keys reuses partitioning by ID, but reshuffles hash partitions.
        return rows.withColumn(TASK_COLUMN, self.task).repartitionById(
            self.n_tasks, TASK_COLUMN
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Hash-partition regular-sized groups into `n_tasks` tasks, to aggregate before a join."""
        return self._placed(df).repartition(self.n_tasks, *self.keys)

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return the rows of the `large` groups without co-locating them."""
        return self._select(df, large=True)

    def lookup(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run `lookup` without reshuffling `ordinary` rows. `keys` must include the group keys."""
        return lookup(
            rows, self.ordinary(table).hint("shuffle_hash"), [TASK_COLUMN, *keys]
        )

    def lookup_oversized(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run `lookup` on `oversized` rows, with the same task size limit as for regular groups."""
        return partitioned_lookup(rows, table, keys, self.n_oversized_tasks)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df if self.large is None else self._select(df, large=False)

    def _select(self, df: DataFrame, large: bool) -> DataFrame:
        if len(self.keys) > 1 or not self.large.isLocal():
            return lookup(
                df, self.large, self.keys, "left_semi" if large else "left_anti"
            )
        # Unlike a join, a filter is pushed down to the tables that were joined to produce `df`.
        key = F.col(self.keys[0])
        is_large = key.isin([row[0] for row in self.large.collect()])
        return df.where(is_large if large else key.isNull() | ~is_large)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups.

    The first DataFrame is partitioned by `keys`, which must be non-null, into tasks sized by row
    count. The second is materialized without a shuffle, or is None if there are no oversized
    groups.
    """
    partitioner = GroupPartitioner.fit([df], keys)
    if partitioner.large is None:
        return df.repartition(partitioner.n_tasks, *keys), None
    flagged = lookup(df, partitioner.large.withColumn("oversized", F.lit(True)), keys)
    materialized_df = materialize(flagged.fillna(False, ["oversized"]), ["oversized"])
    regular_df, oversized_df = (
        materialized_df.where(cond).drop("oversized")
        for cond in ("NOT oversized", "oversized")
    )
    return regular_df.repartition(partitioner.n_tasks, *keys), oversized_df


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregation so that hot keys are partially reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias(
        "_newest"
    )
    return df.groupBy(*keys).agg(latest_record).select(*keys, "_newest.*")


def fill_template(
    template: DataFrame, values: DataFrame, key: str, column: str
) -> DataFrame:
    """Replace `column` in `template` by joining to `values` on `key`. Unmatched rows get null.

    Counts the template first to scale the task count to its size.
    """
    n_tasks = template.count() // MAX_HASHED_ROWS + 1
    return partitioned_lookup(
        template.drop(column), values.select(key, column), [key], n_tasks
    )

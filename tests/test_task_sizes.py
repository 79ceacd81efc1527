"""Test that partition sizes stay bounded even when the session has few shuffle partitions."""

import re

import pytest
from pyspark.sql import functions as F

from spinweave.molecules.features import add_features
from spinweave.molecules.pairs import PAIR_KEY, attach_contributions
from spinweave.operators import group_statistics, joins
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, joins.MAX_GROUP_ROWS_SETTING: 200}
    )
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS", 200, raising=False)


def make_pairs(spark, n_pairs):
    return spark.range(n_pairs).selectExpr(
        "id",
        "concat('m', id div 10) AS molecule_name",
        "id % 2 AS atom_index_0",
        "id % 10 AS atom_index_1",
        "if(id % 50 = 0, NULL, '1JHC') AS type",
    )


def make_contributions(pairs):
    """Build two identical contribution rows per pair, skipping every seventh pair."""
    contributions = pairs.where("id % 7 != 0").select(
        *PAIR_KEY, F.sqrt("id").alias("fc")
    )
    return contributions.union(contributions)


def max_partition_rows(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("n_pairs", [1000, 4000])
def test_contribution_join_partition_size_is_bounded(spark, n_pairs):
    pairs = make_pairs(spark, n_pairs)
    joined = attach_contributions(pairs, make_contributions(pairs))
    expected = pairs.selectExpr(
        "*", "if(id % 7 != 0 AND type IS NOT NULL, sqrt(id), NULL) AS fc"
    )
    assert_same_rows(joined.toPandas(), expected.toPandas())
    assert max_partition_rows(joined) <= 200
    assert get_executed_plan(joined).count("Exchange ") == 2
    assert "Join" not in get_executed_plan(joined.groupBy("molecule_name").count())


def test_contribution_join_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    pairs = make_pairs(spark, 1000)
    skewed = spark.range(1000, 21_000, numPartitions=8).selectExpr(
        "id", "'m0'", "1L", "1L", "'1JHC'"
    )
    joined = attach_contributions(pairs.union(skewed), make_contributions(pairs))
    assert "skew=true" in get_executed_plan(joined)
    assert joined.where("fc = 1").count() == 20_001


@pytest.mark.parametrize("n_pairs", [2000, 8000])
def test_atom_deduplication_partition_count_scales_with_input(
    spark, monkeypatch, n_pairs
):
    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 80_000)
    pairs = make_pairs(spark, n_pairs)
    atoms = pairs.selectExpr(
        "molecule_name",
        "atom_index_1 atom_index",
        "'C' atom",
        "sin(id) x",
        "cos(id) y",
        "1D z",
    )
    result = add_features(pairs, atoms.union(atoms))
    shuffles = re.findall(r"- Exchange .*, (\d+)\), (\w+)", get_executed_plan(result))
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
    assert all(
        2 * n_pairs * len(result.columns) / int(n) <= 80_000 for n, _ in shuffles
    )
    assert result.where("dist IS NOT NULL").count() == n_pairs


def with_group_means(df):
    mean_stat = group_statistics.GroupStatistic("mean", ("key",), "mean", "id")
    return group_statistics.add_group_statistics(df, ["unit"], [mean_stat], "id")


@pytest.mark.parametrize("n_rows", [5000, 20_000])
def test_statistics_join_partition_size_is_bounded_for_oversized_group(
    spark, configure, monkeypatch, n_rows
):
    configure({MAX_LOCAL_ROWS_SETTING: 10})
    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 2000)
    df = spark.range(n_rows).selectExpr(
        "id", "'giant' AS unit", "nullif(id div 2, 7) AS key"
    )
    result = with_group_means(df)
    assert_same_rows(
        result.toPandas(), df.selectExpr("*", "2 * key + 0.5D AS mean").toPandas()
    )
    assert max_partition_rows(result) * len(result.columns) < 1.25 * 2000


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_in_oversized_group_is_split(spark, configure, monkeypatch, hot_key):
    configure(
        {
            MAX_LOCAL_ROWS_SETTING: 10,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 2000)
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "'giant' AS unit", f"if(id < 100, id, {hot_key}) AS key"
    )
    assert max_partition_rows(with_group_means(df)) <= 5000


@pytest.mark.parametrize("n_ids", [2000, 8000])
def test_fill_template_partition_size_is_bounded(spark, n_ids):
    template = spark.range(n_ids).selectExpr(
        "int(nullif(id div 2, 5)) AS id", "0D AS value"
    )
    values = spark.range(0, n_ids, 3).selectExpr("id", "sqrt(id) AS value")
    result = joins.fill_template(template, values, "id", "value")
    expected = template.selectExpr("id", "if(id % 3 = 0, sqrt(id), NULL) AS value")
    assert sorted(result.collect(), key=str) == sorted(expected.collect(), key=str)
    assert max_partition_rows(result) < 1.5 * 200


@pytest.mark.parametrize("n_rows", [5000, 20_000])
def test_detail_join_partition_size_is_bounded_for_oversized_group(
    spark, monkeypatch, n_rows
):
    def join_details(df, detail_df, join):
        return join(df, detail_df, ["unit", "key"]).withColumn(
            "joined_in", F.spark_partition_id()
        )

    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 3000)
    df = spark.range(n_rows).selectExpr("id", "'giant' AS unit", "id div 2 AS key")
    detail_df = spark.range(1, n_rows // 2).selectExpr(
        "'giant' AS unit", "id AS key", "-id AS v"
    )
    count_stat = group_statistics.GroupStatistic("size", (), "count", "v")
    detail_join = group_statistics.DetailJoin(detail_df, join_details)
    result = group_statistics.add_group_statistics(
        df, ["unit"], [count_stat], "id", detail_join
    )
    assert (
        result.where(f"v <=> nullif(-key, 0) AND size = {n_rows - 2}").count() == n_rows
    )
    assert (
        result.toPandas().joined_in.value_counts().max() * len(result.columns)
        < 1.25 * 3000
    )

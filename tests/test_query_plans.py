"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from spinweave.molecules.features import add_features
from spinweave.molecules.pairs import attach_atoms
from spinweave.operators import group_statistics
from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING, split_by_group_size
from spinweave.plans import features
from spinweave.sources.tables import read_tables
from tests.support import get_executed_plan


def test_all_windows_share_one_shuffle_and_four_sorts(spark, odd_folder):
    plan = get_executed_plan(features.pair_features(spark, odd_folder))
    post_join_plan = plan.split("Join")[0]
    assert len(re.findall(r"\bWindow \[", post_join_plan)) == 6
    assert len(re.findall(r"\bSort \[", post_join_plan)) == 4
    assert len(re.findall(r"\bExchange ", post_join_plan)) == 1
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_unused_windows_are_pruned(spark, odd_folder):
    pairs = add_features(*read_tables(spark, odd_folder, "train_pairs", "structures"))
    plan = get_executed_plan(pairs.select("id", "molecule_atom_index_1_dist_max_div"))
    assert len(re.findall(r"\bWindow \[", plan)) == 1


@pytest.fixture
def skewed_pairs(spark):
    """Return skewed pairs where a third of the rows share the same molecule and first atom."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 'giant', string(id div 30)) AS molecule_name",
        "0L AS atom_index_0",
        "id AS atom_index_1",
        "'1JHC' AS type",
    )


def make_atoms(pairs):
    indices = F.explode(F.array("atom_index_0", "atom_index_1")).alias("atom_index")
    atoms = pairs.select("molecule_name", indices)
    return atoms.selectExpr(
        "*", "'C' atom", "sin(atom_index) x", "cos(atom_index) y", "1D z"
    )


def test_oversized_molecule_is_split_across_partitions(configure, skewed_pairs):
    configure({MAX_GROUP_ROWS_SETTING: 1000})
    regular_df, oversized_df = split_by_group_size(skewed_pairs, ["molecule_name"])
    assert (regular_df.count(), oversized_df.count()) == (20_000, 10_000)
    result = add_features(skewed_pairs, make_atoms(skewed_pairs))
    result_pdf = result.select(
        "molecule_couples", F.spark_partition_id().alias("task")
    ).toPandas()
    oversized_pdf = result_pdf[result_pdf.molecule_couples == 10_000]
    assert len(oversized_pdf) == 10_000
    assert oversized_pdf.task.value_counts().max() <= 5000


def test_window_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 8000, raising=False)
    mean_stat = group_statistics.GroupStatistic("mean", (), "mean", "v")
    for n_rows in (20_000, 80_000):
        df = spark.range(n_rows).selectExpr("id", "id div 5 AS unit", "sin(id) AS v")
        result = group_statistics.add_group_statistics(df, ["unit"], [mean_stat], "id")
        result_pdf = result.select(
            "mean", F.spark_partition_id().alias("task")
        ).toPandas()
        assert len(result_pdf) == n_rows
        assert result_pdf.task.value_counts().max() * len(result.columns) < 1.25 * 8000


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_atoms_are_scanned_once_and_joins_are_pruned_for_pair_counts(spark, odd_folder):
    joined = attach_atoms(*read_tables(spark, odd_folder, "train_pairs", "structures"))
    assert get_executed_plan(joined).count("FileScan") == 2
    assert "Join" not in get_executed_plan(joined.groupBy("molecule_name").count())


@pytest.mark.usefixtures("no_broadcasts")
def test_atom_join_splits_skewed_partitions_when_broadcast_is_disabled(skewed_pairs):
    plan = get_executed_plan(attach_atoms(skewed_pairs, make_atoms(skewed_pairs)))
    assert "SortMergeJoin(skew=true)" in plan
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_atom_join_partition_count_scales_with_input(
    configure, monkeypatch, skewed_pairs
):
    configure({MAX_GROUP_ROWS_SETTING: 1000})
    monkeypatch.setattr(group_statistics, "MAX_TASK_VALUES", 40_000)
    for n_ids in (7_500, 30_000):
        pairs = skewed_pairs.where(f"molecule_name != 'giant' AND id < {n_ids}")
        result = add_features(pairs, make_atoms(pairs))
        post_shuffle_plan, shuffle_plan = get_executed_plan(result).split(
            "Exchange ", 1
        )
        assert post_shuffle_plan.count("Join ") == 2
        n_partitions = int(re.match(r".*?, (\d+)\), REPARTITION", shuffle_plan)[1])
        assert pairs.count() * len(result.columns) / n_partitions <= 40_000

"""Test that co-partitioning pairs and atoms produces the same features as a plain join."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spinweave.molecules.features import add_features
from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING, GroupPartitioner
from tests.support import get_executed_plan


@pytest.fixture
def pairs(spark):
    """Pairs where molecule `long` has many train rows and few test rows; `m59` has no matching atoms."""
    return spark.range(1000).selectExpr(
        "if(id % 100 < 3, 'test', 'train') AS split",
        "id",
        "if(id < 600, concat('m', id div 10), 'long') AS molecule_name",
        "id % 3 AS atom_index_0",
        "nullif(id % 7, 6) AS atom_index_1",
        "if(id % 2 = 0, '1JHC', '2JHH') AS type",
    )


@pytest.fixture
def atoms(spark):
    """Atoms with every row duplicated; molecule `m0` has far more atoms than pairs."""
    unique_atoms = spark.range(700).selectExpr(
        "CASE WHEN id < 295 THEN concat('m', id div 5) WHEN id < 300 THEN 'long' ELSE 'm0' END"
        " AS molecule_name",
        "if(id < 300, id % 5, id) AS atom_index",
        "if(id % 2 = 0, 'C', 'H') AS atom",
        "sin(id) AS x",
        "cos(id) AS y",
        "sqrt(id) AS z",
    )
    return unique_atoms.union(unique_atoms)


def test_partitioner_separates_groups_oversized_in_any_table(configure, pairs, atoms):
    configure({MAX_GROUP_ROWS_SETTING: 100})
    partitioner = GroupPartitioner.fit([pairs, atoms], ["molecule_name"], task_rows=20)
    assert partitioner.n_rows == [1000, 1400]
    assert sorted(row[0] for row in partitioner.large.collect()) == ["long", "m0"]
    partition_ids = (
        partitioner.ordinary(atoms)
        .select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert (len(partition_ids), partitioner.oversized(atoms).count()) == (580, 820)
    assert partition_ids.value_counts().max() <= 100
    assert "Join" not in get_executed_plan(partitioner.oversized(pairs))


def test_features_do_not_depend_on_join_strategy(configure, pairs, atoms):
    def compute_features():
        return (
            add_features(pairs, atoms).toPandas().sort_values("id", ignore_index=True)
        )

    baseline = compute_features()
    configure({MAX_GROUP_ROWS_SETTING: 100})
    assert len(baseline) == 1000
    pd.testing.assert_frame_equal(compute_features(), baseline, rtol=1e-9, atol=1e-9)

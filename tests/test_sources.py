"""Tests for reading and writing CSV, versioned output, keyed tables and scratch storage."""

from dataclasses import replace
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from spinweave.sources import scratch
from spinweave.sources.scratch import (
    materialize,
    collect_or_materialize,
    temporary_tables,
)
from spinweave.sources.tables import read_table
from spinweave.sources.versions import new_version, publish_parquet, read_published


def test_interrupted_write_keeps_previous_version_published(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish_parquet(spark.range(1), root)
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, root, "parquet"
    ) as version:
        spark.range(2).write.parquet(version.path)
        raise KeyboardInterrupt
    assert read_published(spark, root).count() == 1
    publish_parquet(spark.range(3), root)
    assert read_published(spark, root).count() == 3


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def materialize_and_get_path(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    retained_path = materialize_and_get_path(spark.range(3))
    with temporary_tables(spark):
        temporary_path = materialize_and_get_path(spark.range(3))
        assert temporary_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists()
    assert not temporary_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "table")


@pytest.mark.usefixtures("tight_limits")
def test_only_small_results_are_collected(spark):
    small = collect_or_materialize(spark.range(4))
    large = collect_or_materialize(spark.range(5))
    assert (small.isLocal(), small.count()) == (True, 4)
    assert (large.isLocal(), large.count()) == (False, 5)


@pytest.mark.usefixtures("tight_limits")
def test_large_result_is_computed_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    assert (
        collect_or_materialize(
            spark.range(50).mapInArrow(count_rows, "id bigint")
        ).count()
        == 50
    )
    assert n_computed.value == 50

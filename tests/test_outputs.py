"""Tests for batch job outputs and idempotency."""

import json
import re
import shutil
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from spinweave.plans import (
    features,
    ingestion,
    loading,
    quality,
    revisions,
)
from spinweave.sources.tables import read_table
from spinweave.sources.versions import read_published
from spinweave.streaming.revisions import stream_upsert_structures
from tests.support import assert_same_rows, to_pandas


def read_by_manifest(output_dir):
    names = json.loads((output_dir / "submission" / "manifest.json").read_text())[
        "files"
    ]
    parts = [pd.read_csv(output_dir / "submission" / name) for name in names]
    return pd.concat(part for part in parts if len(part))


def read_reports(output_dir):
    return json.loads(max(output_dir.glob("reports/*/report.json")).read_text())


def test_each_pair_is_either_quarantined_or_published(
    spark, odd_folder, odd_expected, tmp_path
):
    quarantined = to_pandas(quality.quarantine_pairs(spark, odd_folder, str(tmp_path)))
    assert quarantined.reason.nunique() == 6
    for split, failed in quarantined.groupby("split"):
        source = odd_expected(f"{split}_pairs")
        passed = to_pandas(read_published(spark, f"{tmp_path}/passed_{split}_pairs"))
        assert_same_rows(passed, source[~source.id.isin(failed.id)])


def test_loading_reports_the_shape_of_each_split(
    spark, odd_folder, odd_expected, tmp_path
):
    loading.load_pairs(spark, odd_folder, str(tmp_path))
    assert read_reports(tmp_path)["shapes"] == odd_expected("table_shape").to_dict(
        "records"
    )


def test_downcast_tables_preserve_values(spark, odd_folder, odd_expected, tmp_path):
    downcasts = to_pandas(features.narrow_numeric(spark, odd_folder, str(tmp_path)))
    for split, expected in odd_expected("pair_features").groupby("split"):
        published_df = read_published(spark, f"{tmp_path}/narrowed_{split}")
        split_downcasts = downcasts[downcasts.split == split]
        assert set(zip(split_downcasts.column_name, split_downcasts.to_type)) <= set(
            published_df.dtypes
        )
        expected = expected[published_df.columns]
        assert_same_rows(to_pandas(published_df).astype(expected.dtypes), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_pair_files,
        ingestion.ingest_structure_files,
        revisions.upsert_structures,
    ],
)
def test_loading_is_idempotent(job, spark, odd_folder, odd_expected, tmp_path):
    job(spark, odd_folder, str(tmp_path))
    rerun_result = to_pandas(job(spark, odd_folder, str(tmp_path)))
    assert_same_rows(rerun_result, odd_expected(job.__name__))

"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import shutil
import zlib

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from spinweave.streaming import deliveries, pairs, revisions
from spinweave.streaming.repeats import deduplicate_stream
from spinweave.streaming.runner import Pace
from tests.support import assert_same_rows, to_pandas

N_PARTS = 3
STREAMS = {
    pairs.stream_group_stats: ["train_pairs"],
    pairs.stream_join_contributions: ["train_pairs", "scalar_coupling_contributions"],
    pairs.stream_score_pairs: ["test_pairs"],
    deliveries.stream_ingest_pair_files: ["csv_lines"],
    deliveries.stream_score_drops: ["csv_lines"],
    revisions.stream_upsert_structures: ["structure_revisions"],
    revisions.stream_daily_revisions: ["structure_revisions"],
}


def write_input_part(source_dir, input_dir, table, part_id):
    """Write one part of a table to the stream's input directory.

    CSV lines are split by file drop, newest first. Other tables are split randomly by row.
    """
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    if table == "csv_lines":
        parts = np.array(
            ["cba".index(name[0]) for name in rows["file_name"].to_pylist()]
        )
    else:
        parts = (
            np.random.default_rng(zlib.crc32(table.encode())).permutation(len(rows))
            % N_PARTS
        )
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows.filter(parts == part_id), table_dir / f"{part_id}.parquet")


@pytest.mark.parametrize(
    ("job", "comes_first"),
    [
        (deliveries.stream_ingest_pair_files, pc.field("line_no") < 3),
        (
            deliveries.stream_score_drops,
            pc.ends_with(pc.field("file_name"), "test.csv"),
        ),
    ],
)
def test_delivery_split_across_batches_raises(
    job, comes_first, spark, odd_folder, tmp_path
):
    shutil.copy(f"{odd_folder}/saved_forests.parquet", tmp_path)
    lines = pq.read_table(f"{odd_folder}/csv_lines.parquet")
    table_dir = tmp_path / "csv_lines.parquet"
    table_dir.mkdir()
    for part_id, predicate in enumerate((comes_first, ~comes_first)):
        pq.write_table(lines.filter(predicate), table_dir / f"{part_id}.parquet")
    with pytest.raises(StreamingQueryException, match="arrived in more than one batch"):
        job(spark, str(tmp_path), f"{tmp_path}/output", Pace(files_per_batch=1))


def test_duplicates_are_dropped_before_the_shuffle(spark, tmp_path):
    df = spark.range(0, 9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    df.write.parquet(f"{tmp_path}/rows")
    stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/rows")
    writer = (
        deduplicate_stream(stream, ["key"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 6001
    assert state.customMetrics["numDroppedDuplicateRows"] <= 1


def test_contribution_join_is_stateless(spark, odd_folder, odd_expected, tmp_path):
    actual = to_pandas(
        pairs.stream_join_contributions(spark, odd_folder, str(tmp_path))
    )
    assert_same_rows(actual, odd_expected("stream_join_contributions"))
    assert list(tmp_path.glob("checkpoints/*/commits"))
    assert not list(tmp_path.glob("checkpoints/*/state"))

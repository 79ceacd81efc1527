"""Streaming jobs that ingest and score delivered CSV lines.

Parsing a line requires its file's header, and scoring a pair requires the atoms from its drop
(delivery folder). Each file or drop must therefore arrive in a single micro-batch. The stream fails
if it detects one that spans multiple batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.forests.model import Forest
from spinweave.functions.text import parent_folder
from spinweave.molecules.deliveries import (
    ORIGIN,
    PAIR_TABLES,
    accepted_lines,
    pair_table,
    parse_deliveries,
    quarantine_lines,
    split_of_file,
    upsert_pairs,
)
from spinweave.molecules.pairs import ATOM_KEY
from spinweave.molecules.supplied_forests import read_final_forest, score_pairs
from spinweave.operators.csv_lines import count_statuses
from spinweave.operators.joins import get_latest_per_key
from spinweave.session import run_concurrently
from spinweave.sources.keyed_table import KeyedTable
from spinweave.sources.scratch import (
    cached,
    resolve_output_folder,
    collect_or_materialize,
)
from spinweave.sources.tables import SCHEMAS, InputError, stream_table
from spinweave.streaming.runner import Pace, run_stream


def _require_single_batch_per_unit(
    lines: DataFrame, unit: Column, state_path: str
) -> None:
    """Record each unit's checksum at `state_path`, raising if it differs from the stored one.

    A batch replayed after a restart contains the same lines, so it passes the check.
    """
    checksums = collect_or_materialize(
        lines.groupBy(unit.alias("unit")).agg(
            F.sum(F.xxhash64("file_name", "line_no").cast("decimal(20)")).alias(
                "checksum"
            )
        )
    )
    state = KeyedTable(lines.sparkSession, state_path, dict(checksums.dtypes), ["unit"])
    if state.exists() and (
        mismatch := state.read(matching=checksums.select("unit"))
        .subtract(checksums)
        .first()
    ):
        raise InputError(
            f"the lines of '{mismatch.unit}' arrived in more than one batch, so what was written for it"
            " is incomplete; deliver them in one Parquet file, and start again with a new output"
        )
    state.upsert(checksums)


def stream_ingest_pair_files(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest pair files incrementally and return accepted, rejected and current counts per file.

    Pairs are upserted into `<output>/delivered_pairs`, where an older file never overwrites a newer
    one. Invalid lines are quarantined in `<output>/rejected_lines`.
    """
    output = resolve_output_folder(spark, output)
    schema = {"file_name": "string", "n_accepted": "bigint", "n_rejected": "bigint"}
    loaded_files = KeyedTable(spark, f"{output}/loaded_files", schema, ["file_name"])

    def ingest_batch(lines: DataFrame) -> None:
        with cached(parse_deliveries(lines, PAIR_TABLES)) as parsed:
            _require_single_batch_per_unit(
                parsed, F.col("file_name"), f"{output}/arrived_files"
            )
            n_rejected = F.expr("n_lines - n_blank - n_accepted")
            counts = count_statuses(parsed).withColumn("n_rejected", n_rejected)
            run_concurrently(
                spark,
                lambda: quarantine_lines(parsed, output),
                lambda: upsert_pairs(parsed, output),
                lambda: loaded_files.upsert(counts),
            )

    stream = stream_table(spark, folder, "csv_lines", pace.files_per_batch)
    run_stream(stream, ingest_batch, f"{output}/checkpoints/delivered_pairs", pace)
    current_counts = pair_table(spark, output).read().groupBy("file_name").count()
    return (
        loaded_files.read()
        .join(current_counts, "file_name", "left")
        .withColumns(
            {"split": split_of_file(), "n_current": F.coalesce("count", F.lit(0))}
        )
        .select("file_name", "split", "n_accepted", "n_rejected", "n_current")
    )


def score_drops(parsed: DataFrame, forest: Forest) -> DataFrame:
    """Score each drop's accepted test pairs against only that drop's pairs and atoms."""
    # The same molecule can appear in multiple drops, so qualify its name by drop while scoring.
    molecule_key = F.to_json(F.array(parent_folder("file_name"), "molecule_name"))
    pairs, atoms = (
        accepted_lines(parsed, table)
        .select(
            *SCHEMAS[table], *ORIGIN, F.col("molecule_name").alias("delivered_name")
        )
        .withColumn("molecule_name", molecule_key)
        for table in ("test_pairs", "structures")
    )
    scored = score_pairs(
        get_latest_per_key(pairs, ["id", "file_name"], list(ORIGIN)),
        get_latest_per_key(atoms, ATOM_KEY, list(ORIGIN)),
        forest,
    )
    return scored.withColumn("molecule_name", F.col("delivered_name"))


def stream_score_drops(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score new molecules as their files arrive, keeping the latest prediction for each pair.

    Invalid lines are quarantined in `<output>/rejected_lines`.
    """
    output = resolve_output_folder(spark, output)
    forest = read_final_forest(spark, folder)
    schema = {"id": "bigint", "molecule_name": "string", **ORIGIN}
    schema |= {"dist": "double", "prediction": "double"}
    predictions = KeyedTable(
        spark, f"{output}/drop_predictions", schema, ["id"], list(ORIGIN)
    )

    def score_batch(lines: DataFrame) -> None:
        with cached(parse_deliveries(lines, ["test_pairs", "structures"])) as parsed:
            _require_single_batch_per_unit(
                parsed, parent_folder("file_name"), f"{output}/arrived_drops"
            )
            run_concurrently(
                spark,
                lambda: quarantine_lines(parsed, output),
                lambda: predictions.upsert(score_drops(parsed, forest)),
            )

    stream = stream_table(spark, folder, "csv_lines", pace.files_per_batch)
    run_stream(stream, score_batch, f"{output}/checkpoints/drop_predictions", pace)
    return predictions.read().drop("received_at", "line_no")

"""Streaming jobs that process atom structure revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.functions.numeric import euclidean_distance
from spinweave.functions.times import hours_between, utc_day
from spinweave.molecules.pairs import ATOM_KEY, AXES, deduplicate_atoms
from spinweave.operators.columns import with_suffix
from spinweave.operators.joins import lookup
from spinweave.plans.revisions import REVISION_ORDER
from spinweave.sources.keyed_table import KeyedTable
from spinweave.sources.scratch import resolve_output_folder
from spinweave.sources.tables import read_table, stream_table
from spinweave.streaming.repeats import deduplicate_stream
from spinweave.streaming.runner import Pace, run_stream

LATENESS_THRESHOLD_HOURS = 24


def _read_deduplicated_revisions(
    spark: SparkSession, folder: str, pace: Pace
) -> DataFrame:
    revisions = stream_table(spark, folder, "structure_revisions", pace.files_per_batch)
    return deduplicate_stream(revisions, ["revision_id"])


def stream_upsert_structures(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each atom's latest revision and revision count, handling late and duplicate rows."""
    output = resolve_output_folder(spark, output)
    atom_state = F.struct("revision_id", "revised_at", "atom", *AXES)
    atoms = (
        _read_deduplicated_revisions(spark, folder, pace)
        .groupBy(*ATOM_KEY)
        .agg(
            F.max_by(atom_state, F.struct(*REVISION_ORDER)).alias("newest"),
            F.count("*").alias("n_revisions"),
        )
        .select(*ATOM_KEY, "newest.*", "n_revisions")
    )
    table = KeyedTable(spark, f"{output}/revised_atoms", dict(atoms.dtypes), ATOM_KEY)
    run_stream(
        atoms, table.upsert, f"{output}/checkpoints/revised_atoms", pace, "update"
    )
    return table.read()


def stream_daily_revisions(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate revision counts, late arrivals and atom displacement per UTC day.

    State is keyed by day and molecule, so late rows update the correct day and distinct molecule
    counts are exact without storing a set of names per day.
    """
    output = resolve_output_folder(spark, output)
    structures = deduplicate_atoms(
        read_table(spark, folder, "structures").select(*ATOM_KEY, *AXES)
    )
    revisions = lookup(
        _read_deduplicated_revisions(spark, folder, pace),
        with_suffix(structures, AXES, "_before"),
        ATOM_KEY,
    )
    displacement = euclidean_distance(AXES, [f"{axis}_before" for axis in AXES])
    totals = revisions.groupBy(
        utc_day("revised_at").alias("revised_on"), "molecule_name"
    ).agg(
        F.count("*").alias("n_revisions"),
        F.count_if(
            hours_between("revised_at", "received_at") > LATENESS_THRESHOLD_HOURS
        ).alias("n_late"),
        F.count(displacement).alias("n_shifts"),
        F.sum(displacement).alias("total_shift"),
        F.max(displacement).alias("max_shift"),
    )
    keys = ["revised_on", "molecule_name"]
    table = KeyedTable(spark, f"{output}/daily_revisions", dict(totals.dtypes), keys)
    run_stream(
        totals, table.upsert, f"{output}/checkpoints/daily_revisions", pace, "update"
    )
    return (
        table.read()
        .groupBy("revised_on")
        .agg(
            F.sum("n_revisions").alias("n_revisions"),
            F.count("*").alias("n_molecules"),
            F.sum("n_late").alias("n_late"),
            F.try_divide(F.sum("total_shift"), F.sum("n_shifts")).alias("mean_shift"),
            F.max("max_shift").alias("max_shift"),
        )
    )

"""Jobs that apply atom revisions to previously stored structures and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.molecules.pairs import ATOM_KEY, LABEL
from spinweave.molecules.supplied_forests import read_final_forest, score_pairs
from spinweave.operators.joins import lookup, get_latest_per_key
from spinweave.plans.reporting import log
from spinweave.plans.scoring import export_origin, export_submission
from spinweave.session import run_concurrently
from spinweave.sources.csv_files import read_submission, write_submission
from spinweave.sources.keyed_table import KeyedTable
from spinweave.sources.scratch import (
    materialize,
    resolve_output_folder,
    collect_or_materialize,
)
from spinweave.sources.tables import SCHEMAS, read_tables

# Ordering columns for an atom's versions; higher is newer. Both are null in original records.
REVISION_ORDER = {"revised_at": "timestamp", "revision_id": "bigint"}


def upsert_structures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert revisions into a stored copy of the structures, keeping each atom's latest version.

    `outcome` indicates whether the atom was 'kept', 'updated' or 'inserted'. The upsert is
    idempotent, and revisions may be applied out of order or in separate batches.
    """
    structures, revisions = read_tables(
        spark, folder, "structures", "structure_revisions"
    )
    root = f"{resolve_output_folder(spark, output)}/revised_structures"
    schema = {**SCHEMAS["structures"], **REVISION_ORDER}
    table = KeyedTable(spark, root, schema, ATOM_KEY, list(REVISION_ORDER))
    if not table.exists():
        table.upsert(structures)
    table.upsert(revisions)

    original_keys = (
        structures.select(*ATOM_KEY).distinct().withColumn("original", F.lit(True))
    )
    outcome = (
        F.when(F.col("revision_id").isNull(), "kept")
        .when(F.col("original"), "updated")
        .otherwise("inserted")
    )
    current = table.read().join(original_keys, list(ATOM_KEY), "left")
    return current.select(
        *SCHEMAS["structures"], "revision_id", outcome.alias("outcome")
    )


def _rescore_revised(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `id` and new `prediction` of every test pair whose molecule has a revision."""
    test, structures, revisions = read_tables(
        spark, folder, "test_pairs", "structures", "structure_revisions"
    )
    revised_molecules = collect_or_materialize(
        revisions.select("molecule_name").distinct()
    )
    pairs, original_atoms = (
        lookup(table, revised_molecules, ["molecule_name"], "left_semi")
        for table in (test, structures)
    )
    atom_versions = revisions.unionByName(original_atoms, allowMissingColumns=True)
    atoms = get_latest_per_key(atom_versions, ATOM_KEY, list(REVISION_ORDER))
    return score_pairs(pairs, atoms, read_final_forest(spark, folder)).select(
        "id", "prediction"
    )


def upsert_submission(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the submission under `output`, rescoring only revised molecules.

    The baseline is the submission exported from the same input tables, created first if missing.
    Features are computed per molecule, so the result matches a full export from the revised atoms.
    """
    output = resolve_output_folder(spark, output)
    root = f"{output}/submission"

    def read_or_export_submission() -> DataFrame:
        try:
            return read_submission(spark, root, export_origin(spark, folder))
        except FileNotFoundError:
            return export_submission(spark, folder, output)

    submission, rescored = run_concurrently(
        spark,
        read_or_export_submission,
        lambda: materialize(_rescore_revised(spark, folder)),
    )
    changes = lookup(
        submission, rescored.withColumn("found", F.lit(True)), ["id"]
    ).selectExpr(
        "id",
        f"{LABEL} AS previous",
        f"if(found, prediction, {LABEL}) AS {LABEL}",
        "found IS NOT NULL AS rescored",
    )
    path = write_submission(changes, root, "revised")
    log.info("wrote the updated submission to %s", path)
    return changes

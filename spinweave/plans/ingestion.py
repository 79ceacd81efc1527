"""Jobs that validate incoming CSV files line by line and load the valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinweave.molecules.deliveries import (
    PAIR_TABLES,
    accepted_lines,
    check_lines,
    pair_table,
    parse_deliveries,
    quarantine_lines,
    structure_table,
    upsert_pairs,
)
from spinweave.operators.csv_lines import count_statuses, infer_types
from spinweave.session import run_concurrently
from spinweave.sources.scratch import cached, resolve_output_folder
from spinweave.sources.tables import read_table


def audit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report header validity and invalid line counts by reason for each incoming file."""
    return count_statuses(check_lines(read_table(spark, folder, "csv_lines")))


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each incoming file from all values, without sampling."""
    return infer_types(read_table(spark, folder, "csv_lines"))


def ingest_pair_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming train and test files into one pair table, so corrections replace old rows.

    Invalid lines are quarantined in `<output>/rejected_lines`. The load is idempotent.
    """
    output = resolve_output_folder(spark, output)
    with cached(
        parse_deliveries(read_table(spark, folder, "csv_lines"), PAIR_TABLES)
    ) as parsed:
        run_concurrently(
            spark,
            lambda: quarantine_lines(parsed, output),
            lambda: upsert_pairs(parsed, output),
        )
    return pair_table(spark, output).read().drop("received_at")


def ingest_structure_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert atoms from incoming structure files into a stored copy of the structures table.

    Invalid lines are quarantined in `<output>/rejected_lines`. The load is idempotent.
    """
    output = resolve_output_folder(spark, output)
    table = structure_table(spark, output)
    if not table.exists():
        table.upsert(read_table(spark, folder, "structures"))
    with cached(
        parse_deliveries(read_table(spark, folder, "csv_lines"), ["structures"])
    ) as parsed:
        run_concurrently(
            spark,
            lambda: quarantine_lines(parsed, output),
            lambda: table.upsert(accepted_lines(parsed, "structures")),
        )
    return table.read().drop("received_at")

"""Jobs that load the input tables and join them to the pairs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.molecules.pairs import (
    SPLITS,
    TRAIN_ONLY,
    attach_atoms,
    attach_contributions,
    read_pairs,
    union_splits,
)
from spinweave.operators.profiling import profile_tables
from spinweave.plans.reporting import publish_reports
from spinweave.session import run_concurrently
from spinweave.sources.csv_files import (
    FILE_NAMES,
    OPTIONAL_TABLES,
    CsvStyle,
    read_csv_tables,
    write_csv_tables,
)
from spinweave.sources.scratch import resolve_output_folder
from spinweave.sources.tables import has_table, read_table, read_tables
from spinweave.sources.versions import new_version


def load_csv_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the input tables as CSV with headers, read them back and profile each column.

    The profile shows whether the CSV round trip loses any data.
    """
    names = [
        n for n in FILE_NAMES if n not in OPTIONAL_TABLES or has_table(spark, folder, n)
    ]
    tables = dict(zip(names, read_tables(spark, folder, *names), strict=True))
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/csv", "tables"
    ) as version:
        write_csv_tables(spark, tables, version.path)
    return profile_tables(
        read_csv_tables(spark, version.path, style=CsvStyle(multiline=True))
    )


def import_csv_tables(
    spark: SparkSession, folder: str, output: str, csv: CsvStyle = CsvStyle()
) -> DataFrame:
    """Convert a folder of CSV inputs into the Parquet tables that the other jobs read.

    The tables are written directly under `output` and must not exist yet. Returns their profile.
    """
    tables = read_csv_tables(spark, folder, style=csv)
    writes = (
        partial(tables[name].write.parquet, f"{output}/{name}.parquet")
        for name in tables
    )
    run_concurrently(spark, *writes)
    return profile_tables(
        dict(zip(tables, read_tables(spark, output, *tables), strict=True))
    )


def join_components(spark: SparkSession, folder: str) -> DataFrame:
    """Join each train pair to the four contributions that sum to its label."""
    return read_pairs(spark, folder, TRAIN_ONLY, with_terms=True).drop("split")


def attach_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Join each pair to both atoms' elements and coordinates, without reading contributions."""
    return attach_atoms(
        read_pairs(spark, folder), read_table(spark, folder, "structures")
    )


def _load_splits(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    train, test, structures, contributions = read_tables(
        spark,
        folder,
        "train_pairs",
        "test_pairs",
        "structures",
        "scalar_coupling_contributions",
    )
    splits = zip(
        SPLITS, (attach_contributions(train, contributions), test), strict=True
    )
    return {split: attach_atoms(pairs, structures) for split, pairs in splits}


def _get_split_shapes(splits: dict[str, DataFrame]) -> DataFrame:
    return union_splits(
        {
            split: df.selectExpr(
                "count(*) AS n_rows", f"{len(df.columns)} AS n_columns"
            )
            for split, df in splits.items()
        }
    )


def load_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join all pairs to their atoms' elements and coordinates, and train pairs to contributions.

    No pair is dropped or duplicated, and unmatched columns are null. Reports each split's shape.
    """
    splits = _load_splits(spark, folder)
    publish_reports(spark, output, shapes=_get_split_shapes(splits))
    return union_splits(splits)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each loaded split."""
    return _get_split_shapes(_load_splits(spark, folder))


def preview_pairs(spark: SparkSession, folder: str, n_rows: int = 3) -> DataFrame:
    """Return the first `n_rows` train pairs by id, applying the limit before the joins."""
    train, structures, contributions = read_tables(
        spark, folder, "train_pairs", "structures", "scalar_coupling_contributions"
    )
    preview = train.orderBy("id").limit(n_rows).toArrow()
    in_preview = F.col("molecule_name").isin(preview["molecule_name"].to_pylist())
    with_terms = attach_contributions(
        spark.createDataFrame(preview), contributions.where(in_preview)
    )
    return attach_atoms(with_terms, structures.where(in_preview))

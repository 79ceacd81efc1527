"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinweave.functions.numeric import quoted
from spinweave.session import run_concurrently
from spinweave.sources import files

Schema = Mapping[str, str]

_PAIR = {
    "molecule_name": "string",
    "atom_index_0": "bigint",
    "atom_index_1": "bigint",
    "type": "string",
}
_ATOM = {"molecule_name": "string", "atom_index": "bigint"}
_ATOM_STATE = {"atom": "string", "x": "double", "y": "double", "z": "double"}
_CONTRIBUTIONS = dict.fromkeys(("fc", "sd", "pso", "dso"), "double")
_TENSOR = dict.fromkeys(
    ("xx", "yx", "zx", "xy", "yy", "zy", "xz", "yz", "zz"), "double"
)

SCHEMAS: Mapping[str, Schema] = {
    "train_pairs": {"id": "bigint", **_PAIR, "scalar_coupling_constant": "double"},
    "test_pairs": {"id": "bigint", **_PAIR},
    "structures": {**_ATOM, **_ATOM_STATE},
    "scalar_coupling_contributions": {**_PAIR, **_CONTRIBUTIONS},
    "sample_submission": {"id": "bigint", "scalar_coupling_constant": "double"},
    "mulliken_charges": {**_ATOM, "mulliken_charge": "double"},
    "magnetic_shielding_tensors": {**_ATOM, **_TENSOR},
    "potential_energy": {"molecule_name": "string", "potential_energy": "double"},
    "structure_revisions": {
        "revision_id": "bigint",
        **_ATOM,
        **_ATOM_STATE,
        "revised_at": "timestamp",
        "received_at": "timestamp",
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "received_at": "timestamp",
    },
    "saved_forests": {
        "target": "string",
        "tree_no": "bigint",
        "node_no": "bigint",
        "feature": "string",
        "threshold": "double",
        "node_value": "double",
        "n_samples": "bigint",
        "impurity": "double",
    },
}


class InputError(ValueError):
    """A required file or column is missing."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an `InputError` listing any required columns missing from `source`."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source} lacks the required column(s): {', '.join(missing)}")


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    return files.exists(spark, f"{folder}/{table}.parquet")


def table_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return the table's path, or raise an `InputError` if it does not exist."""
    path = f"{folder}/{table}.parquet"
    if not has_table(spark, folder, table):
        raise InputError(f"required table {path} is missing")
    return path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` (a file or folder) and cast it to its declared schema."""
    path = table_path(spark, folder, table)
    df = spark.read.parquet(files.escape_glob(path))
    schema = SCHEMAS[table]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df.columns, schema, path)
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables with `read_table`, listing files and checking schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, table) for table in tables)
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<folder>/<table>.parquet` as a file stream that processes each new file once."""
    table_path(spark, folder, table)
    reader = spark.readStream.schema(schema_to_ddl(SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{files.escape_glob(folder)}/{{{table}.parquet}}")

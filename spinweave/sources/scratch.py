"""Scratch storage for intermediate results that are computed once and survive executor loss.

Results are written to a per-process subfolder of the shared `spark.checkpoint.dir`. The subfolder
is deleted when the process exits. Nothing outside it is ever deleted.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinweave.functions.numeric import quoted
from spinweave.sources import files

MAX_LOCAL_ROWS_SETTING = "spinweave.maxLocalRows"
DEFAULT_MAX_LOCAL_ROWS = 10_000

_scratch_folders: dict[str, str] = {}
_scratch_folders_lock = Lock()
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by this module. It is left behind if the JVM has already stopped."""
    with suppress(Py4JError, ConnectionError):
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when this process exits."""
    root = _get_scratch_root(spark)
    with _scratch_folders_lock:
        if root not in _scratch_folders:
            _scratch_folders[root] = f"{root}/spinweave-{uuid4().hex}"
            atexit.register(_remove_scratch_folder, spark, _scratch_folders[root])
    return f"{_scratch_folders[root]}/{label}-{uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `frame` to scratch storage and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    if (scoped_paths := _scoped_tables.get()) is not None:
        scoped_paths.append(path)
    # These tables hold mostly continuous values, which do not benefit from dictionary encoding.
    frame.write.option("parquet.enable.dictionary", False).partitionBy(
        *partition_by
    ).parquet(path)
    stored = spark.read.schema(frame.schema).parquet(files.escape_glob(path))
    return stored.selectExpr(*map(quoted, frame.columns)) if partition_by else stored


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it ends, rather than at process exit."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in paths:
            _remove_scratch_folder(spark, path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def max_local_rows(spark: SparkSession) -> int:
    """Return the row limit for collecting and broadcasting an intermediate result."""
    return int(spark.conf.get(MAX_LOCAL_ROWS_SETTING, str(DEFAULT_MAX_LOCAL_ROWS)))


def collect_or_materialize(frame: DataFrame) -> DataFrame:
    """Evaluate `frame` once, collecting it to the driver only if it is small enough.

    Up to `spinweave.maxLocalRows` rows are returned as a local table (`isLocal()` is true), which
    is safe to broadcast. A larger result is materialized and stays distributed.
    """
    spark = frame.sparkSession
    limit = max_local_rows(spark)
    with cached(frame):
        rows = frame.limit(limit + 1).toArrow()
        return (
            spark.createDataFrame(rows)
            if rows.num_rows <= limit
            else materialize(frame)
        )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame of known size that Spark reads without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

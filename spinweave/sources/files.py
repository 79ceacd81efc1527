"""Small-file operations through the session's Hadoop file systems."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def filter_existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    paths, to_hadoop_path = list(paths), spark._jvm.org.apache.hadoop.fs.Path
    file_system = resolve_hadoop_path(spark, paths[0])[0] if paths else None
    return [path for path in paths if file_system.exists(to_hadoop_path(path))]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, paths: Iterable[str], salt: str = "") -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load([escape_glob(path) for path in paths])
    digests = F.xxhash64(F.lit(salt), "path", "length", "modificationTime")
    return listing.select(F.hex(F.coalesce(F.bit_xor(digests), F.lit(0)))).first()[0]


def write_json(
    spark: SparkSession, path: str, content: Any, replace: bool = False
) -> None:
    """Write a JSON file. Fails if the file already exists, unless `replace` is set."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, replace)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex[:8]}.draft"
    write_json(spark, temp_path, content)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()

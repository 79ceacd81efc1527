"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to a new numbered folder and is committed by writing a completion marker last.
Readers skip folders without a marker, so an interrupted write leaves the previous version current.
Cleanup of old versions is left to the owner's retention policy. Assumes one writer per output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spinweave.sources import files

COMPLETION_MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    label: str
    path: str


def list_complete_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the committed versions under `root`, oldest first."""
    version_names = [
        name for name in files.list_names(spark, root) if name[0].isdigit()
    ]
    versions = []
    for marker in files.filter_existing(
        spark, (f"{root}/{name}/{COMPLETION_MARKER}" for name in version_names)
    ):
        path = marker.removesuffix(f"/{COMPLETION_MARKER}")
        number, _attempt, label = path.removeprefix(f"{root}/").split("-", 2)
        versions.append(Version(int(number), label, path))
    return sorted(versions)


def get_latest_version(
    spark: SparkSession, root: str, label: str | None = None
) -> Version:
    """Return the latest committed version under `root`, optionally filtered by `label`."""
    versions = [
        version
        for version in list_complete_versions(spark, root)
        if label in (None, version.label)
    ]
    if not versions:
        raise FileNotFoundError(f"{root} holds no completely written version")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, root: str, label: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error."""
    number = (
        max(
            (version.number for version in list_complete_versions(spark, root)),
            default=0,
        )
        + 1
    )
    version = Version(number, label, f"{root}/{number:06d}-{uuid4().hex[:8]}-{label}")
    yield version
    files.write_json(spark, f"{version.path}/{COMPLETION_MARKER}", {"version": number})


def publish_parquet(frame: DataFrame, root: str) -> DataFrame:
    """Commit `frame` as a new Parquet version under `root` and read it back."""
    spark = frame.sparkSession
    with new_version(spark, root, "parquet") as version:
        frame.write.parquet(version.path)
    return spark.read.schema(frame.schema).parquet(files.escape_glob(version.path))


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version committed by `publish_parquet` under `root`."""
    return spark.read.parquet(files.escape_glob(get_latest_version(spark, root).path))

"""Logging and reporting helpers for jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from spinweave.sources import files
from spinweave.sources.scratch import resolve_output_folder, temporary_tables
from spinweave.sources.versions import new_version

log = logging.getLogger("spinweave")


def publish_reports(
    spark: SparkSession, output: str | None, **reports: DataFrame | Iterable[Mapping]
) -> None:
    """Log small reports (a few dozen records) and write them as JSON under `<output>/reports`."""
    content = {}
    for title, records in reports.items():
        if isinstance(records, DataFrame):
            records = (row.asDict() for row in records.collect())
        content[title] = list(records)
        for record in content[title]:
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{key}={value}" for key, value in record.items()),
            )
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/reports", "report"
    ) as version:
        files.write_json(spark, f"{version.path}/report.json", content)


def fixed_size(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose result size is independent of its input size.

    The result is collected eagerly so that the job's intermediate tables can be deleted.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark):
            result = job(spark, *args, **kwargs)
            return (
                result if result.isLocal() else spark.createDataFrame(result.toArrow())
            )

    return wrapper

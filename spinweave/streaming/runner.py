"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spinweave.sources.scratch import temporary_tables


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, e.g. '1 minute'.

    Without an `interval`, the job processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_path: str,
    settings: Pace,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch until the query terminates, raising on failure.

    Spark replays the uncommitted batch after a restart, so `write_batch` must be idempotent, e.g.
    an upsert into a keyed table.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            write_batch(batch)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

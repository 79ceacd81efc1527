"""Streaming deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, regardless of how late duplicates arrive. Null keys compare equal.

    Streaming `dropDuplicates` has no partial aggregation and shuffles every row for a key to one
    task. To limit skew, each task first deduplicates within each Arrow batch it reads.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )

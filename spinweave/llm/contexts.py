"""Extract and count lexical context patterns: the words around a slot, such as 'me at _'."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spinweave.llm.batches import rebatch_by_text_size
from spinweave.llm.texts import sanitized_text
from spinweave.sources.scratch import materialize

SLOT = "_"
# Allowed pattern shapes, as (words before the slot, words after the slot).
SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))
# Characters searched on each side of the slot. This also bounds the pattern length.
CONTEXT_LENGTH = 40
# Buckets in the broadcast hash filter. A smaller filter shuffles more rows for the same result.
FILTER_SIZE = 2**22
# Distinct hashes a task pre-aggregates before flushing their counts to the shuffle.
MAX_PENDING_CODES = 2**19

_WORD_PATTERN = re.compile(r"[^\W\d_]+|[:#]")


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the patterns around `text[start:end]`, one per shape with enough context words."""
    before = _WORD_PATTERN.findall(text[max(0, start - CONTEXT_LENGTH) : start].lower())
    after = _WORD_PATTERN.findall(text[end : end + CONTEXT_LENGTH].lower())
    return [
        " ".join([*before[len(before) - n_before :], SLOT, *after[:n_after]])
        for n_before, n_after in SHAPES
        if n_before <= len(before) and n_after <= len(after)
    ]


def count_occurrences(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add `n_occurrences`, the corpus count of each distinct `pattern` with any word in its slot.

    Patterns are counted by 64-bit hash. Tasks prefilter the hashes with a fixed-size broadcast
    filter, so most word pairs in the corpus are never shuffled.
    """

    @F.arrow_udf("bigint")
    def hash_patterns(values: pa.Array) -> pa.Array:
        return pa.array(map(_hash_pattern, values.to_pylist()), pa.int64())

    hashed_patterns = materialize(patterns.withColumn("code", hash_patterns("pattern")))
    hash_filter = np.zeros(FILTER_SIZE, bool)
    hash_filter[
        hashed_patterns.select(F.pmod("code", FILTER_SIZE))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(hash_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: Counter[int] = Counter()
        for batch in rebatch_by_text_size(batches):
            for hashes in _hash_contexts(batch["text"].to_pylist()):
                pending.update(
                    hashes[
                        broadcast_filter.value[hashes % len(broadcast_filter.value)]
                    ].tolist()
                )
                if len(pending) > MAX_PENDING_CODES:
                    yield _counts_to_batch(pending)
                    pending.clear()
        yield _counts_to_batch(pending)

    partial_counts = documents.select(sanitized_text()).mapInArrow(
        count_partition, "code bigint, n bigint"
    )
    totals = partial_counts.groupBy("code").agg(F.sum("n").alias("n_occurrences"))
    return (
        hashed_patterns.join(totals, "code", "left")
        .fillna(0, "n_occurrences")
        .drop("code")
    )


def _counts_to_batch(counts: Counter[int]) -> pa.RecordBatch:
    columns = (counts.keys(), counts.values())
    return pa.record_batch(
        [np.fromiter(column, np.int64) for column in columns], ["code", "n"]
    )


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64).view(
        np.int64
    )


def _position_weights(n_before: int, n_after: int) -> np.ndarray:
    """Return the weights for summing word hashes: an odd number per position, 0 for the slot."""
    positions = np.arange(-n_before, n_after + 1)
    return (_hash_words(map(str, positions)) | 1) * (positions != 0)


def _hash_pattern(pattern: str) -> int:
    words = pattern.split(" ")
    n_before = words.index(SLOT)
    return int(
        _hash_words(words) @ _position_weights(n_before, len(words) - n_before - 1)
    )


def _hash_contexts(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Yield each shape's hashes at every position. Padding keeps patterns from spanning texts."""
    padding = _hash_words(["", ""])
    parts = [padding]
    for text in texts:
        parts += [_hash_words(_WORD_PATTERN.findall(text.lower())), padding]
    hashes = np.concatenate(parts)
    for shape in SHAPES:
        yield sliding_window_view(hashes, sum(shape) + 1) @ _position_weights(*shape)

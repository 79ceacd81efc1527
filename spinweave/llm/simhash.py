"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spinweave.llm.batches import rebatch_by_text_size, iter_word_chunks
from spinweave.llm.hamming import link_fingerprints
from spinweave.llm.skew import first_per_key, skew_join
from spinweave.llm.texts import sanitized_text
from spinweave.operators.components import connected_components
from spinweave.sources.scratch import materialize


@dataclass(frozen=True)
class SimHash:
    """SimHash over `shingle_words`-word shingles, with Hamming threshold `max_distance`."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingle hashes, as a signed integer.

        ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
        one shingle is treated as a single shingle. A text with no words has fingerprint 0.
        """
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in self._shingles(text.lower()):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
            n_shingles += len(hashes)
        return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        words, n_words = [], 0
        for chunk in iter_word_chunks(text):
            words = words[max(0, len(words) - self.shingle_words + 1) :] + chunk
            n_words += len(chunk)
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
        if 0 < n_words < self.shingle_words:
            yield iter([b" ".join(words)])


def find_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every input row.

    `component_id` is the smallest id in the row's connected component, including its own, and is
    null only if all of those ids are null. Texts with no words are matched by fingerprint like any
    other. Duplicate rows get identical results.
    """
    fingerprints = _materialize_fingerprints(documents, simhash)
    grouped = skew_join(
        fingerprints,
        _group_by_fingerprint(fingerprints, simhash),
        "fingerprint",
        "n_rows",
    )
    return grouped.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    groups = _group_by_fingerprint(
        _materialize_fingerprints(documents, simhash), simhash
    )
    representatives = groups.where("first = leader").select(
        F.col("leader").alias("identity")
    )
    rows = documents.select(F.struct("*").alias("row"), _document_sort_key())
    deduplicated = first_per_key(
        rows, "identity", F.col("row").dropFields("text").cast("string")
    )
    # A semi join would be pushed below the deduplication and shuffle every duplicate row.
    return deduplicated.join(representatives, "identity").select("row.*")


def _document_sort_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    fields = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(sanitized_text()))
    # Match the materialized type exactly, so joining on this key needs no cast or extra shuffle.
    return fields.cast("struct<unnamed: boolean, doc_id: bigint, hash: bigint>").alias(
        "identity"
    )


def _materialize_fingerprints(documents: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(map(simhash.fingerprint, texts), pa.int64())
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = documents.select(_document_sort_key(), sanitized_text())
    schema = texts.selectExpr("identity", "bigint(NULL) AS fingerprint").schema
    return materialize(texts.mapInArrow(fingerprint_batches, schema))


def _group_by_fingerprint(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return `n_rows`, the `first` document and the component's `leader` per fingerprint."""
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("n_rows")
        )
    )
    edges = link_fingerprints(groups, simhash.max_distance).withColumn(
        "graph", F.lit(0)
    )
    labels = connected_components(materialize(edges), ["graph"], "a", "b")
    labelled = materialize(
        groups.join(
            labels.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
        )
    )
    singletons, linked = (
        labelled.where(f"component IS {state}") for state in ("NULL", "NOT NULL")
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("n_members")
    )
    clustered = skew_join(
        linked, materialize(representatives), "component", "n_members"
    ).drop("n_members")
    all_groups = singletons.withColumn("leader", F.col("first")).unionByName(clustered)
    return materialize(all_groups.drop("component"))

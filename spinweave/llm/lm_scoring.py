"""Score texts by how well language models trained on the corpus compress them.

Two models are trained: context-tree weighting over bytes, and a word unigram baseline. Both score a
text by summing over its units (byte n-grams or words). The model tables grow with the corpus, so
only their most frequent units are broadcast. The remaining units cannot be hot keys and are looked
up with a join.

Both models read a text as its ASCII-lowercased words followed by one end token.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.llm.batches import (
    as_lists,
    list_offsets,
    text_bytes,
    rebatch_by_text_size,
)
from spinweave.llm.context_tree import MAX_DEPTH, compute_ngram_log_probs
from spinweave.llm.texts import doc_id, sanitized_text
from spinweave.sources.scratch import materialize

# Uppercase letters never occur in lowercased text, so they are safe start and end markers.
_START, _END = "S", "E"
# Longer words are replaced by their digest to bound the size of every unit.
_MAX_WORD_BYTES = 64
# Distinct units a task pre-aggregates before flushing their counts to the shuffle.
_MAX_PENDING_UNITS = 2**19
_UNIT_TYPES = {"word": "string", "gram": "bigint"}

# Dictionary-encoded units for a batch of texts, with per-text offsets.
_Units = tuple[pa.DictionaryArray, np.ndarray]


def score_documents(
    documents: DataFrame,
    is_training: Column,
    depth: int = 4,
    max_broadcast_units: int = 2**18,
) -> DataFrame:
    """Train on rows where `is_training` is true and score all rows, with `depth` bytes of context.

    Returns `doc_id`, `is_training`, and the context tree's `score` (log10 probability), `n_bytes`
    and `bits_per_byte`. The baseline `base_score` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over
    the text's `n_tokens` tokens, where c is the token's training count, N is `train_tokens` and V
    is the training vocabulary size. `n_known` counts the tokens with c > 0.

    An empty text contains only the end token. Duplicate rows and rows with a null ID are each
    trained on and scored. With no training rows, all bytes are equally likely.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = documents.select(doc_id(), training_flag, sanitized_text())
    partial_counts = texts.mapInArrow(
        partial(_count_units, depth),
        "word string, gram bigint, n bigint, n_train bigint",
    )
    counts = materialize(
        partial_counts.groupBy("word", "gram")
        .sum("n", "n_train")
        .toDF(*partial_counts.columns)
    )
    words, ngrams = (counts.where(F.col(kind).isNotNull()) for kind in _UNIT_TYPES)
    n_train, vocab_size = words.selectExpr(
        "nvl(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    word_log_p = F.log10(F.col("n_train") + 0.5) - math.log10(
        n_train + 0.5 * (vocab_size + 1)
    )
    models = {
        "word": words.withColumn("log_p", word_log_p),
        "gram": materialize(
            ngrams.join(compute_ngram_log_probs(ngrams, depth), "gram")
        ),
    }
    return _sum_over_units(texts, models, depth, max_broadcast_units).selectExpr(
        "doc_id",
        "is_training",
        "word_n AS n_tokens",
        "word_n_known AS n_known",
        f"{n_train}L AS train_tokens",
        "word_log_p AS base_score",
        "gram_log_p AS score",
        "gram_n AS n_bytes",
        "-gram_log_p / log10(2) / gram_n AS bits_per_byte",
    )


def _sum_over_units(
    texts: DataFrame,
    models: Mapping[str, DataFrame],
    depth: int,
    max_broadcast_units: int,
) -> DataFrame:
    """Compute `<kind>_n`, `<kind>_n_known` and `<kind>_log_p` for each text and unit kind."""
    tables = {
        kind: model.selectExpr(f"{kind} AS unit", "n", "n_train > 0 AS known", "log_p")
        for kind, model in models.items()
    }
    frequent = {
        kind: _most_frequent(table, max_broadcast_units)
        for kind, table in tables.items()
    }
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = "doc_id bigint, is_training boolean, " + ", ".join(
        f"{kind}_n bigint, {kind}_n_known bigint, {kind}_log_p double, {kind}_rare array<{dtype}>"
        for kind, dtype in _UNIT_TYPES.items()
    )
    partial_scores = texts.mapInArrow(
        partial(_sum_frequent_units, depth, broadcast_tables), schema
    )
    materialized = scored = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast_tables.unpersist()

    for kind, table in tables.items():
        rare_scores = (
            materialized.select("row", F.explode(f"{kind}_rare").alias("unit"))
            .join(table, "unit")
            .groupBy("row")
            .agg(F.count_if("known").alias("n_known"), F.sum("log_p").alias("log_p"))
        )
        sums = {
            f"{kind}_{name}": F.expr(f"{kind}_{name} + nvl({name}, 0)")
            for name in ("n_known", "log_p")
        }
        scored = (
            scored.join(rare_scores, "row", "left")
            .withColumns(sums)
            .drop("n_known", "log_p")
        )
    return scored


def _most_frequent(table: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent units, in whole buckets of floor(4 * log2(n))."""
    bucket = F.floor(4 * F.log2("n"))
    running_total, cutoff = 0, -1
    for bucket_id, n_units in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_units) > limit:
            cutoff = bucket_id
            break
    return table.where(bucket > cutoff).drop("n").toArrow()


def _extract_units(texts: pa.Array, depth: int) -> dict[str, _Units]:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), _END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    words = tokens.flatten()
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    if long_words := words.filter(is_long).cast(pa.binary()).to_pylist():
        digests = [_START + hashlib.sha224(word).hexdigest() for word in long_words]
        words = pc.replace_with_mask(words, is_long, pa.array(digests))

    padded = pc.binary_join_element_wise(
        _START * depth, pc.binary_join(tokens, " "), ""
    )
    data, offsets = text_bytes(padded)
    # Read a sliding window as a big-endian integer to get the n-gram ending at each position.
    windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=(1,))
    padding_indices = (offsets[:-1, None] + np.arange(depth)).ravel()
    ngrams = np.delete(windows & 256 ** (depth + 1) - 1, padding_indices)
    return {
        "word": (words.dictionary_encode(), list_offsets(tokens)),
        "gram": (
            pa.array(ngrams).dictionary_encode(),
            offsets - depth * np.arange(len(offsets)),
        ),
    }


def _count_units(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list[pa.Table]] = {kind: [] for kind in _UNIT_TYPES}

    def drain_pending(kind: str) -> pa.Table:
        grouped = pa.concat_tables(pending[kind]).group_by(kind, use_threads=False)
        pending[kind] = []
        summed = grouped.aggregate([("n", "sum"), ("n_train", "sum")])
        return summed.rename_columns({"n_sum": "n", "n_train_sum": "n_train"})

    def to_output_batches(counts: pa.Table) -> list[pa.RecordBatch]:
        types = {"word": pa.string(), "gram": pa.int64()}
        null_columns = {
            kind: pa.nulls(len(counts), dtype) for kind, dtype in types.items()
        }
        return pa.table(
            null_columns | dict(zip(counts.column_names, counts.columns))
        ).to_batches()

    for batch in rebatch_by_text_size(batches):
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        for kind, (units, offsets) in _extract_units(batch["text"], depth).items():
            bins = 2 * units.indices.to_numpy() + is_training.repeat(np.diff(offsets))
            n_held_out, n_train = (
                np.bincount(bins, minlength=2 * len(units.dictionary)).reshape(-1, 2).T
            )
            counts = {
                kind: units.dictionary,
                "n": n_held_out + n_train,
                "n_train": n_train,
            }
            pending[kind].append(pa.table(counts))
            if sum(map(len, pending[kind])) > 2 * _MAX_PENDING_UNITS:
                if len(totals := drain_pending(kind)) > _MAX_PENDING_UNITS:
                    yield from to_output_batches(totals)
                else:
                    pending[kind].append(totals)
    for kind in _UNIT_TYPES:
        if pending[kind]:
            yield from to_output_batches(drain_pending(kind))


def _sum_frequent_units(
    depth: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's broadcast units and list its rare units for a later join."""
    # Lookup misses return index -1, so append a sentinel entry that adds nothing to the sums.
    tables = {
        kind: (
            pd.Index(table["unit"].to_numpy()),
            np.append(table["known"].to_numpy(), False),
            np.append(table["log_p"].to_numpy(), 0.0),
        )
        for kind, table in frequent.value.items()
    }
    for batch in rebatch_by_text_size(batches):
        columns = {name: batch[name] for name in ("doc_id", "is_training")}
        for kind, (units, offsets) in _extract_units(batch["text"], depth).items():
            unit_index, is_known, log_p = tables[kind]
            unique_units = units.dictionary.to_numpy(zero_copy_only=False)
            indices = unit_index.get_indexer(unique_units).take(
                units.indices.to_numpy()
            )
            rare_positions = np.flatnonzero(indices < 0)
            rare_units = units.take(rare_positions).dictionary_decode()
            columns |= {
                f"{kind}_n": np.diff(offsets),
                f"{kind}_n_known": np.add.reduceat(
                    is_known[indices], offsets[:-1], dtype=np.int64
                ),
                f"{kind}_log_p": np.add.reduceat(log_p[indices], offsets[:-1]),
                f"{kind}_rare": as_lists(
                    rare_units, rare_positions.searchsorted(offsets)
                ),
            }
        yield pa.record_batch(columns)

"""Mix sources to target weights with exact word counts, using only built-in functions.

Each source's documents are ordered by hash to compute a prefix sum of their sizes. A source's word
budget consists of full epochs plus a remainder, which ends at a cutoff in that order. Sampling only
needs these cutoffs, so the texts themselves are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.llm.skew import skew_join, with_prefix_sum
from spinweave.llm.texts import count_words, doc_id, first_words, sanitized_text
from spinweave.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Settings for sampling `total_share` of the corpus's words, up to `max_epochs` per source.

    `weights` maps source names to weights, with unlisted sources defaulting to 0. A sequence is
    assigned round-robin to the sources in code point order, nulls last. A capped source's shortfall
    is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.total_share, self.max_epochs]
        if not weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "a mixture needs weights, and finite numbers that are not negative"
            )


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `taken` for each input row.

    All amounts are word counts, and `taken` includes repeats. A source's `taken` sums to its
    rounded `target` because the document at the cutoff is truncated. Null sources and IDs are
    treated as regular values. Duplicate rows each count; if the cutoff falls on them, they split
    the remaining words equally, rounded down.
    """
    sizes = _materialize_sizes(documents, mixture)
    allocated = _with_taken_words(sizes, _find_cutoffs(sizes, mixture))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows sampled by `plan_mix`, with all columns, once per epoch they appear in.

    The last copy of a document at a cutoff is truncated after its last sampled word, and `n_chars`
    is updated if present. Documents with no words are dropped.
    """
    cutoffs = _find_cutoffs(_materialize_sizes(documents, mixture), mixture)
    allocated = _with_taken_words(
        documents.select(F.struct("*").alias("row"), *_placement_columns(mixture)),
        cutoffs,
    )
    words_left = F.when(
        F.col("taken") > 0, F.sequence("taken", F.lit(1), -F.col("size"))
    )
    copies = allocated.select("row", "size", F.explode(words_left).alias("left"))

    text = first_words(F.col("row.text"), F.col("left"))
    truncated = F.col("row").withField("text", text)
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        truncated = truncated.withField("n_chars", length)
    row = F.when(F.col("left") < F.col("size"), truncated).otherwise(F.col("row"))
    return copies.select(row.alias("row")).select("row.*")


def _placement_columns(mixture: Mixture) -> list[Column]:
    """Return a compact, non-null source join key, the document's sort key and its word count."""
    return [
        F.coalesce(F.sha2(F.col("source").cast("string"), 256), F.lit("")).alias(
            "source_key"
        ),
        F.xxhash64(F.lit(mixture.seed), doc_id(), sanitized_text()).alias("key"),
        count_words(sanitized_text()).alias("size"),
    ]


def _materialize_sizes(documents: DataFrame, mixture: Mixture) -> DataFrame:
    source = F.col("source").cast("string")
    return materialize(documents.select(doc_id(), source, *_placement_columns(mixture)))


def _with_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in mixture.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = with_prefix_sum(
        with_null_flag, [], ["unnamed", "source"], F.lit(1), "rank"
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in mixture.weights))
    return ranked.withColumn(
        "weight", weight_array[F.col("rank") % len(mixture.weights)]
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `target` and `budget` by water-filling, so uncapped sources absorb any shortfall."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (mixture.total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    budget = F.least(F.round(target), F.floor(cap)).cast("bigint")
    return sources.withColumns({"target": target, "budget": budget})


def _find_cutoffs(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's full `epochs` and its partial epoch's cutoff (`cut`, `cut_words`)."""
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    budgets = _with_targets(
        materialize(_with_weights(sources, mixture)), mixture
    ).selectExpr(
        "source_key",
        "n_rows",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )
    key_counts = sizes.groupBy("source_key", "key", "size").agg(
        F.count("*").alias("repeats")
    )
    n_words = F.col("size") * F.col("repeats")
    prefix_sums = with_prefix_sum(
        key_counts, ["source_key"], ["key", "size"], n_words, "before"
    )
    cutoffs = (
        skew_join(prefix_sums, budgets, "source_key", "n_rows")
        .where("before <= remainder AND remainder < before + size * repeats")
        .selectExpr(
            "source_key",
            "struct(key, size) AS cut",
            "(remainder - before) DIV repeats AS cut_words",
        )
    )
    return materialize(budgets.join(cutoffs, "source_key", "left"))


def _with_taken_words(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    sort_key = F.struct("key", "size")
    partial_epoch_words = (
        F.when(sort_key < F.col("cut"), F.col("size"))
        .when(sort_key == F.col("cut"), F.col("cut_words"))
        .otherwise(0)
    )
    joined = skew_join(df, cutoffs, "source_key", "n_rows")
    return joined.withColumn(
        "taken", F.col("epochs") * F.col("size") + partial_epoch_words
    )

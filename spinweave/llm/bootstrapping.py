"""Expand a seed set of trusted instances by pattern-based bootstrapping."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.llm.skew import skew_join
from spinweave.sources.scratch import materialize


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for scoring and accepting patterns.

    A pattern's confidence is the mean confidence of its instances, smoothed by adding the
    pseudocount `doubt` to the denominator. By default, a pattern needs three seeds to be accepted,
    and five to promote a non-seed instance. A pattern that contains a mention in less than
    `min_specificity` of its occurrences is dropped as too generic.
    """

    min_confidence: float = 0.7
    doubt: float = 1.0
    max_steps: int = 3
    min_specificity: float = 0.05

    def __post_init__(self) -> None:
        if self.max_steps < 1:
            raise ValueError("bootstrapping needs at least one step")

    def confidence(self, support_col: str) -> Column:
        """Return the confidence of a pattern whose `n_instances` confidences sum to `support_col`."""
        return F.col(support_col) / (F.col("n_instances") + self.doubt)


class BootstrapResult(NamedTuple):
    """Accepted `pattern`s and trusted `instance`s, each with its `confidence`."""

    patterns: DataFrame
    instances: DataFrame


def bootstrap(
    mentions_df: DataFrame,
    count_occurrences: Callable[[DataFrame], DataFrame],
    settings: BootstrapSettings = BootstrapSettings(),
) -> BootstrapResult:
    """Propagate confidence from the seeds through the instance-pattern graph.

    `mentions_df` has the columns `instance`, `is_seed` and `patterns`. Seeds have confidence 1.
    Each step scores every pattern by its distinct instances, so duplicate texts add no evidence.
    Each non-seed instance then takes the confidence of its best accepted pattern. Iteration stops
    early when a step finds no new instances. Returned instances include their `n_mentions`.

    `count_occurrences` takes a DataFrame of patterns and adds their `n_occurrences` in the corpus,
    counting matches around both mentions and ordinary words.
    """
    exploded_df = mentions_df.select("instance", F.explode("patterns").alias("pattern"))
    edge_counts_df = materialize(exploded_df.groupBy("instance", "pattern").count())
    edges_df = edge_counts_df.drop("count")
    candidates_df = materialize(
        _filter_candidate_patterns(edge_counts_df, count_occurrences, settings)
    )
    instances_df = materialize(
        mentions_df.groupBy("instance").agg(
            F.count("*").alias("n_mentions"),
            F.max(F.when(F.col("is_seed"), 1.0)).alias("given"),
        )
    )
    trusted_df = instances_df.withColumnRenamed("given", "confidence").dropna()
    n_trusted = trusted_df.count()
    for _ in range(settings.max_steps):
        trusted_edges_df = skew_join(edges_df, trusted_df, "instance", "n_mentions")
        support_df = trusted_edges_df.groupBy("pattern").agg(
            F.sum("confidence").alias("support")
        )
        confidence = settings.confidence("support")
        scored_df = support_df.join(candidates_df, "pattern").withColumn(
            "confidence", confidence
        )
        patterns_df = materialize(
            scored_df.where(F.col("confidence") >= settings.min_confidence)
        )

        matched_df = skew_join(edges_df, patterns_df, "pattern", "n_instances")
        propagated_df = matched_df.groupBy("instance").agg(
            F.max("confidence").alias("earned")
        )
        trusted_df = materialize(
            instances_df.join(propagated_df, "instance", "left")
            .selectExpr(
                "instance", "n_mentions", "coalesce(given, earned) AS confidence"
            )
            .dropna()
        )
        n_previous = n_trusted
        n_trusted = trusted_df.count()
        if n_trusted == n_previous:
            break
    return BootstrapResult(patterns_df, trusted_df)


def _filter_candidate_patterns(
    edges_df: DataFrame,
    count_occurrences: Callable[[DataFrame], DataFrame],
    settings: BootstrapSettings,
) -> DataFrame:
    """Keep patterns that meet `min_specificity` and have enough instances to ever be accepted."""
    counts_df = edges_df.groupBy("pattern").agg(
        F.count("*").alias("n_instances"), F.sum("count").alias("n_filled")
    )
    eligible_df = counts_df.where(
        settings.confidence("n_instances") >= settings.min_confidence
    )
    is_specific = F.col("n_filled") >= settings.min_specificity * F.col("n_occurrences")
    return (
        count_occurrences(eligible_df)
        .where(is_specific)
        .select("pattern", "n_instances")
    )

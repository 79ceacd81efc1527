"""Feature importances for forests stored in a node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinweave.operators.joins import lookup

_TREE_KEY = ["target", "tree_no"]


def compute_importances(nodes: DataFrame) -> DataFrame:
    """Compute `Forest.importances` per target from a node table, without loading the forests."""
    node_errors = nodes.withColumn("error", F.expr("n_samples * impurity"))
    splits = node_errors.where("feature IS NOT NULL AND threshold IS NOT NULL")
    for side, parity in (("left", 0), ("right", 1)):
        child = node_errors.where(f"node_no > 1 AND node_no % 2 = {parity}")
        child = child.selectExpr(
            *_TREE_KEY, "node_no div 2 AS node_no", f"error AS {side}_error"
        )
        splits = splits.join(child, [*_TREE_KEY, "node_no"])
    gains = splits.selectExpr(
        *_TREE_KEY, "feature", "error - left_error - right_error AS gain"
    )

    totals = (
        gains.groupBy(*_TREE_KEY)
        .agg(F.sum("gain").alias("tree_gain"))
        .where("tree_gain > 0")
    )
    gain_shares = (
        lookup(gains, totals, _TREE_KEY, "inner")
        .groupBy("target", "feature")
        .agg(F.sum(F.expr("gain / tree_gain")).alias("share"))
    )
    tree_counts = totals.groupBy("target").agg(F.count("*").alias("n_trees"))
    return lookup(gain_shares, tree_counts, ["target"]).selectExpr(
        "target", "feature", "100 * share / n_trees AS importance"
    )


def rank_importances(
    importances: DataFrame, threshold: float, limit: int, ascending: bool = True
) -> DataFrame:
    """Rank features above `threshold` in a `position` column; keep the first `limit` per target."""
    order = F.asc("importance") if ascending else F.desc("importance")
    rank = F.row_number().over(Window.partitionBy("target").orderBy(order, "feature"))
    filtered = importances.where(F.col("importance") > threshold)
    return filtered.withColumn("position", rank).where(F.col("position") <= limit)

"""Train a single regression tree with exact split finding and best-first growth."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.forests.model import ROOT, Node, Tree, child_ids
from spinweave.forests.splits import MIN_RELATIVE_GAIN, TIE_TOLERANCE
from spinweave.functions.numeric import all_finite, double_sql, quoted
from spinweave.operators.columns import melt
from spinweave.operators.ordering import search_sorted


class _Split(NamedTuple):
    gain: float
    feature: str
    last_left_value: float


def grow_best_first(
    df: DataFrame, features: Sequence[str], label: str, max_leaves: int
) -> Tree:
    """Grow a tree on the rows with a finite label, always taking the highest-gain split.

    Thresholds are midpoints between adjacent values. Ties are broken by lowest node id, then
    feature order, then lowest threshold. Each feature must be fully populated or entirely null.
    Returns an empty tree if there are no finite labels. `df` is scanned several times per split.
    """
    train_df = df.where(all_finite(label))
    tree = {
        nid: node
        for nid, node, _ in _compute_node_stats(train_df, F.lit(ROOT), label, label)
    }
    splits: dict[int, _Split] = {}
    new_leaves = list(tree)
    for _ in range(max_leaves - 1):
        if impure_leaves := [nid for nid in new_leaves if tree[nid].impurity > 0]:
            splits |= _find_best_splits(train_df, features, label, tree, impure_leaves)
        if not splits:
            break
        gain_cutoff = max(split.gain for split in splits.values()) * (1 - TIE_TOLERANCE)
        nid = min(leaf for leaf, split in splits.items() if split.gain >= gain_cutoff)
        _, feature, left_max = splits.pop(nid)

        new_leaves = left, right = child_ids(nid)
        side = F.expr(
            f"if({quoted(feature)} <= {double_sql(left_max)}, {left}, {right})"
        )
        stats = _compute_node_stats(
            train_df.where(_leaf_id_expr(tree) == nid), side, label, feature
        )
        (_, tree[left], _), (_, tree[right], right_min) = stats
        midpoint = (left_max + right_min) / 2
        threshold = midpoint if midpoint < right_min else left_max
        tree[nid] = tree[nid]._replace(feature=feature, threshold=threshold)
    return tree


def _leaf_id_expr(tree: Tree) -> Column:
    def build_subtree_sql(node_id: int) -> str:
        node = tree[node_id]
        if not node.is_split:
            return f"{node_id}L"
        left, right = map(build_subtree_sql, child_ids(node_id))
        return f"if({quoted(node.feature)} <= {double_sql(node.threshold)}, {left}, {right})"

    return F.expr(build_subtree_sql(ROOT))


def _compute_node_stats(
    df: DataFrame, node_id_col: Column, label: str, feature: str
) -> list[tuple[int, Node, float]]:
    """Return each node's id, label statistics and minimum value of `feature`."""
    variance = F.when(F.min(label) < F.max(label), F.var_pop(label)).otherwise(0.0)
    stats_df = df.groupBy(node_id_col.alias("_node")).agg(
        F.avg(label), F.count("*"), variance, F.min(feature).cast("double")
    )
    return [
        (nid, Node(*moments), min_val)
        for nid, *moments, min_val in sorted(stats_df.collect())
    ]


def _find_best_splits(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    tree: Tree,
    leaves: Sequence[int],
) -> dict[int, _Split]:
    mean_cases = " ".join(
        f"WHEN {leaf} THEN {double_sql(tree[leaf].value)}" for leaf in leaves
    )
    residuals_df = (
        df.withColumn("_node", _leaf_id_expr(tree))
        .where(F.col("_node").isin(list(leaves)))
        .withColumn("_offset", F.expr(f"{quoted(label)} - CASE _node {mean_cases} END"))
    )
    melted_df = (
        melt(residuals_df, features, ["_node", "_offset"])
        .toDF("node", "offset", "position", "value")
        .where("value IS NOT NULL")
        .withColumn("square", F.expr("offset * offset"))
    )
    best_df = search_sorted(
        melted_df,
        ["node", "position"],
        _prune_cells_by_gain_bound,
        ["offset", "square"],
    )
    splits_df = best_df.groupBy("node").agg(
        F.max("gain"), F.min(F.struct("position", "low"))
    )
    return {
        leaf: _Split(gain, features[feature_idx], value)
        for leaf, gain, (feature_idx, value) in splits_df.collect()
        if gain > MIN_RELATIVE_GAIN * tree[leaf].squared_error
    }


def _prune_cells_by_gain_bound(cells: DataFrame) -> DataFrame:
    """Prune cells whose gain upper bound is below the node's best gain at any cell boundary.

    The bound is the gain from putting each of the cell's rows in its own leaf.
    """

    def score_sql(total: str, n: str) -> str:
        return f"coalesce(try_divide(pow({total}, 2), {n}), 0)"

    right_score = score_sql(
        "offset_total - offset_before - offset", "n_total - n_before - n"
    )
    right_minus_parent = f"{right_score} - {score_sql('offset_total', 'n_total')}"
    gain = (
        f"{score_sql('offset_before + offset', 'n_before + n')} + {right_minus_parent}"
    )
    bound = f"{score_sql('offset_before', 'n_before')} + square + {right_minus_parent}"
    df = cells.selectExpr(
        "*", f"{gain} AS gain", f"if(low < high, {bound}, {gain}) AS bound"
    )
    # Safe to broadcast: one row per leaf, and at most two leaves are searched at a time. `least`
    # stops rounding from pushing a gain above its bound, and reading both columns lets the two
    # sides of the join share one scan.
    best_df = F.broadcast(
        df.groupBy("node").agg(F.max(F.least("gain", "bound")).alias("best"))
    )
    return df.join(best_df, "node").where(
        f"bound >= best * (1 - {double_sql(TIE_TOLERANCE)})"
    )

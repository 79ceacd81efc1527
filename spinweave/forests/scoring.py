"""Score rows with forests, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.forests.batches import bootstrap_counts, finite_values
from spinweave.forests.model import ROOT, Forest, Tree, child_ids
from spinweave.functions.numeric import double_sql, finite_sql, quoted
from spinweave.operators.columns import with_expressions

# Above this many splits the generated method is too large for the JVM to compile, and NumPy on
# Arrow batches is faster.
MAX_SQL_SPLITS = 32

# Scores a batch given its feature matrix, of shape (n_features, n_rows), and its row keys.
_BatchScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PerValueScorer:
    """Scores each row with the forest selected by a numeric column, or null if none matches."""

    column: str
    forests: Mapping[int, Forest]

    @property
    def features(self) -> set[str]:
        return {self.column}.union(
            *(forest.features for forest in self.forests.values())
        )


@dataclass(frozen=True)
class OutOfBagScorer:
    """Scores each training row with its out-of-bag trees, or counts them if `count_only` is set."""

    forest: Forest
    count_only: bool = False

    def __post_init__(self) -> None:
        if self.forest.seed is None:
            raise ValueError(
                "the draws of a forest that was loaded from a table are unknown"
            )

    @property
    def features(self) -> set[str]:
        return self.forest.features


Scorer = Forest | PerValueScorer | OutOfBagScorer


def add_predictions(
    df: DataFrame,
    scorers: Mapping[str, Scorer],
    features: Collection[str] | None = None,
    row_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Add one double column of predictions per scorer, null where no tree applies.

    Splits can read the columns in `features` (default: all columns of `df`); any other feature is
    treated as missing. For out-of-bag scores, `row_key` must match the key used in training.
    """
    available_cols = set(df.columns if features is None else features)
    feature_exprs = {
        name: f"double({quoted(name) if name in available_cols else 'NULL'})"
        for name in sorted(
            set().union(*(scorer.features for scorer in scorers.values()))
        )
    }
    only_forests = all(isinstance(scorer, Forest) for scorer in scorers.values())
    if (
        only_forests
        and sum(len(forest.splits) for forest in scorers.values()) <= MAX_SQL_SPLITS
    ):
        return with_expressions(
            df,
            {
                name: _forest_sql(forest, feature_exprs)
                for name, forest in scorers.items()
            },
        )

    batch_scorers = [
        _make_batch_scorer(scorer, list(feature_exprs)) for scorer in scorers.values()
    ]
    output_cols = list(scorers)

    @F.arrow_udf(", ".join(f"{quoted(name)} double" for name in scorers))
    def predict(*arrays: pa.Array) -> pa.Array:
        keys = arrays[0].to_numpy()
        columns = np.array([finite_values(array) for array in arrays[1:]])
        scores = [score(columns, keys) for score in batch_scorers]
        return pa.StructArray.from_arrays(
            [pa.array(values, mask=np.isnan(values)) for values in scores], output_cols
        )

    has_oob_scorer = any(
        isinstance(scorer, OutOfBagScorer) for scorer in scorers.values()
    )
    keys = F.xxhash64(*row_key) if has_oob_scorer else F.lit(0)
    predictions = predict(keys, *map(F.expr, feature_exprs.values()))
    scored = df.withColumn("_predictions", predictions)
    flattened = with_expressions(
        scored, {name: f"_predictions.{quoted(name)}" for name in scorers}
    )
    return flattened.drop("_predictions")


def _tree_sql(tree: Tree, feature_exprs: Mapping[str, str], node_id: int = ROOT) -> str:
    node = tree[node_id]
    if not node.is_split:
        return double_sql(node.value)
    left, right = (
        _tree_sql(tree, feature_exprs, child) for child in child_ids(node_id)
    )
    goes_left = (
        f"{finite_sql(feature_exprs[node.feature])} <= {double_sql(node.threshold)}"
    )
    return f"if({goes_left}, {left}, {right})"


def _forest_sql(forest: Forest, feature_exprs: Mapping[str, str]) -> str:
    if not forest.trees:
        return double_sql(None)
    total = " + ".join(_tree_sql(tree, feature_exprs) for tree in forest.trees)
    low, high = map(double_sql, forest.leaf_range)
    return f"least(greatest(({total}) / {len(forest.trees)}, {low}), {high})"


class _FlatTree:
    """An array-based tree for vectorised, level-by-level traversal. Leaves point to themselves."""

    def __init__(self, tree: Tree, features: Sequence[str]) -> None:
        node_ids = sorted(tree)
        index = {node_id: i for i, node_id in enumerate(node_ids)}
        nodes = [tree[node_id] for node_id in node_ids]
        self.depth = node_ids[-1].bit_length() - 1
        self.values = np.array([node.value for node in nodes], float)
        self.features = np.array(
            [features.index(n.feature) if n.is_split else 0 for n in nodes]
        )
        self.thresholds = np.array(
            [n.threshold if n.is_split else np.nan for n in nodes], float
        )
        # The left child's index is always the right child's index minus one.
        self.right = np.array(
            [index[child_ids(n)[1] if tree[n].is_split else n] for n in node_ids]
        )

    def predict(self, columns: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        offsets = self.features * columns.shape[-1]
        idx = 0
        for _ in range(self.depth):
            goes_left = columns.take(
                offsets.take(idx) + row_indices
            ) <= self.thresholds.take(idx)
            idx = self.right.take(idx) - goes_left
        return self.values.take(idx)


class _FlatForest:
    def __init__(self, forest: Forest, features: Sequence[str]) -> None:
        self.trees = [_FlatTree(tree, features) for tree in forest.trees]
        self.leaf_range = forest.leaf_range if forest.trees else None

    def predict(self, columns: np.ndarray, keys: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(keys))
        totals = np.zeros(len(keys))
        for tree in self.trees:
            totals += tree.predict(columns, row_indices)
        return self.mean(totals, np.full(len(keys), len(self.trees)))

    def mean(self, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        means = np.divide(
            totals, counts, out=np.full(len(totals), np.nan), where=counts > 0
        )
        # Clip because rounding can push the mean of equal leaf values just outside the label range.
        return means.clip(*self.leaf_range) if self.trees else means


def _make_batch_scorer(scorer: Scorer, features: Sequence[str]) -> _BatchScorer:
    if isinstance(scorer, Forest):
        return _FlatForest(scorer, features).predict
    if isinstance(scorer, PerValueScorer):
        forests = {
            value: _FlatForest(model, features)
            for value, model in scorer.forests.items()
        }
        return partial(_score_per_value, forests, features.index(scorer.column))
    forest = _FlatForest(scorer.forest, features)
    return partial(_score_out_of_bag, forest, scorer.forest.seed, scorer.count_only)


def _score_per_value(
    forests: Mapping[int, _FlatForest],
    chooser: int,
    columns: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    scores = np.full(len(keys), np.nan)
    for value, forest in forests.items():
        indices = np.flatnonzero(columns[chooser] == value)
        if len(indices):
            scores[indices] = forest.predict(
                columns.take(indices, axis=1), keys.take(indices)
            )
    return scores


def _score_out_of_bag(
    forest: _FlatForest,
    seed: int,
    count_only: bool,
    columns: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    totals = np.zeros(len(keys))
    oob_counts = np.zeros(len(keys))
    for tree_no, tree in enumerate(forest.trees):
        oob_indices = np.flatnonzero(bootstrap_counts(keys, seed, tree_no) == 0)
        oob_counts[oob_indices] += 1
        if not count_only:
            totals[oob_indices] += tree.predict(columns, oob_indices)
    return oob_counts if count_only else forest.mean(totals, oob_counts)

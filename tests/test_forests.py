"""Test forest training, pruning and scoring against brute-force references on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spinweave.forests import scoring, splits, training
from spinweave.forests.batches import GROUP, bootstrap_counts
from spinweave.forests.exact_tree import grow_best_first
from spinweave.forests.importance import compute_importances
from spinweave.forests.model import Forest, load_forests, build_node_table
from spinweave.forests.scoring import PerValueScorer, OutOfBagScorer, add_predictions
from spinweave.forests.splits import find_splits
from spinweave.forests.thresholds import Subset, compute_thresholds
from spinweave.forests.training import (
    ForestSettings,
    ForestTask,
    fit_forest,
    fit_forests,
)
from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING
from tests import brute_force
from tests.support import to_pandas

FEATURES = ["a", "b", "c"]
SETTINGS = ForestSettings(n_trees=4, max_depth=3, max_features=2)


@pytest.fixture(scope="module")
def frame(spark):
    """Training data with low-cardinality features, so binning preserves every split threshold."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 12, (600, 3)).astype(float), columns=FEATURES)
    pdf["y"] = 1e6 + 5 * (pdf.a > 3) + pdf.b * (pdf.c > 7) + rng.normal(size=600)
    pdf.loc[::50, "y"] = np.inf
    table = pa.Table.from_pandas(pdf.assign(id=range(600), fold=np.arange(600) % 3))
    return spark.createDataFrame(table).coalesce(3)


@pytest.fixture(scope="module")
def rows(frame):
    return to_pandas(frame.withColumn("key", F.xxhash64("id")))


@pytest.fixture(scope="module")
def forest(frame):
    return fit_forest(frame, FEATURES, "y", SETTINGS)


def assert_same_trees(actual, expected):
    for tree, expected_tree in zip(actual, expected, strict=True):
        assert tree.keys() == expected_tree.keys()
        for node_id, node in tree.items():
            assert (node.feature, node.threshold) == expected_tree[node_id][3:]
            assert node[:3] == pytest.approx(
                expected_tree[node_id][:3], rel=1e-12, abs=1e-7
            )


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    first, second = (
        bootstrap_counts(np.arange(-50_000, 50_000), 42, tree_no) for tree_no in (0, 1)
    )
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), 0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_each_tree_matches_best_first_reference_on_its_bootstrap_sample(frame, rows):
    fitted = fit_forest(
        frame, FEATURES, "y", ForestSettings(n_trees=3, max_depth=9, max_leaves=5)
    )
    labelled = rows[np.isfinite(rows.y)]
    expected = []
    for tree_no in range(3):
        sample = labelled.loc[
            labelled.index.repeat(bootstrap_counts(labelled.key.values, 42, tree_no))
        ]
        expected.append(
            brute_force.fit_best_first_tree(sample[FEATURES], sample.y, max_leaves=5)
        )
    assert_same_trees(fitted.trees, expected)


def test_forest_does_not_depend_on_partitioning_or_memory(frame, forest, monkeypatch):
    monkeypatch.setattr(training, "MAX_HISTOGRAM_BYTES", 40_000)
    assert_same_trees(
        fit_forest(frame.repartition(5), FEATURES, "y", SETTINGS).trees, forest.trees
    )


def test_large_passes_shuffle_histograms_once_per_core(spark, frame, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    count_partition = splits._count_partition
    n_tasks = spark.sparkContext.accumulator(0)

    def count_partition_spy(*args):
        n_tasks.add(1)
        return count_partition(*args)

    stump_settings = replace(SETTINGS, max_depth=1)
    expected = fit_forest(frame, FEATURES, "y", stump_settings)
    monkeypatch.setattr(splits, "LARGE_PASS_BYTES", 1000, raising=False)
    monkeypatch.setattr(splits, "_count_partition", count_partition_spy)
    actual = fit_forest(frame.repartition(3 * cores), FEATURES, "y", stump_settings)
    assert_same_trees(actual.trees, expected.trees)
    assert n_tasks.value == cores


def test_training_is_unaffected_by_cache_eviction(spark, frame, forest, monkeypatch):
    def find_splits_then_clear_cache(*args):
        best_splits = find_splits(*args)
        spark.catalog.clearCache()
        return best_splits

    monkeypatch.setattr(training, "find_splits", find_splits_then_clear_cache)
    assert fit_forest(frame, FEATURES, "y", SETTINGS) == forest


def test_smaller_forest_matches_pruned_larger_forest(frame, forest):
    smaller = fit_forest(
        frame, FEATURES, "y", replace(SETTINGS, n_trees=2, max_depth=2)
    )
    assert_same_trees(smaller.trees, forest.with_first_trees(2).with_max_depth(2).trees)


def test_splits_on_highly_sparse_feature(spark):
    df = spark.range(800_000).selectExpr(
        "id",
        "double(id % 40000 = 7) rare",
        "sin(id) noise",
        "100 * rare + cos(3 * id) / 99 y",
    )
    forest = fit_forest(
        df, ["noise", "rare"], "y", ForestSettings(n_trees=2, max_depth=1)
    )
    assert forest.importances() == {"rare": 100}


def test_finds_threshold_in_sparsely_labelled_data(spark):
    df = spark.range(800_000).selectExpr(
        "id",
        "double(id) AS x",
        "if(id BETWEEN 500000 AND 501999, double(id >= 501000), NULL) AS y",
    )
    for tree in fit_forest(
        df, ["x"], "y", ForestSettings(n_trees=2, max_depth=1)
    ).trees:
        assert tree[1].threshold == pytest.approx(500_999.5, abs=2000 / 127)


def test_thresholds_follow_quantiles_regardless_of_partitioning(spark):
    columns = {
        "normal": "sin(id) + sin(id * id) + cos(7 * id)",
        "heavy_tailed": "tan(id)",
        "crowded": "if(id % 10 = 0, 1e6 * sin(id), 1000 + sin(id) / 1e3)",
    }
    df = spark.range(50_000, numPartitions=1).selectExpr(
        f"0 AS {GROUP}",
        "1D AS y",
        *(f"{expr} AS {name}" for name, expr in columns.items()),
    )
    subset = Subset(0, "y")
    thresholds, repartitioned_thresholds = (
        compute_thresholds(input_df, {subset: list(columns)}, 128)[1][subset]
        for input_df in (df, df.repartitionByRange(7, "normal"))
    )
    values = to_pandas(df)
    for name in columns:
        assert np.array_equal(thresholds[name], repartitioned_thresholds[name])
        assert 64 < len(thresholds[name]) < 128
        assert np.bincount(
            thresholds[name].searchsorted(values[name])
        ).max() < 0.03 * len(values)


def test_feature_sampling_excludes_only_constant_features(frame):
    nullable_feature = F.expr("if(a > 3, NULL, 1D)")
    constants = {f"constant_{i}": F.lit(2.0) for i in range(30)}
    labelled = frame.withColumns(
        {**constants, "gap": nullable_feature, "high": F.expr("double(a > 3)")}
    )
    settings = ForestSettings(n_trees=2, max_depth=1, max_features=1)
    for tree in fit_forest(labelled, [*constants, "gap"], "high", settings).trees:
        assert (tree[1].feature, tree[2].value, tree[3].value) == pytest.approx(
            ("gap", 0, 1)
        )


def test_degenerate_groups_give_constant_or_null_predictions(frame):
    grouped = frame.withColumn("g", F.least("id", F.lit(3)))
    labels = {0: "y", 1: "0.1", 2: "NULL", 3: "0.7", 4: "y"}
    tasks = {
        group: ForestTask(label, SETTINGS, group) for group, label in labels.items()
    }
    forests = fit_forests(grouped, FEATURES, tasks, group="g")
    scored = add_predictions(grouped, {"p": PerValueScorer("g", forests)})
    assert set(scored.select("g", "p").collect()) == {
        (0, None),
        (1, 0.1),
        (2, None),
        (3, 0.7),
    }
    assert not forests[3].splits


def test_forest_without_features_predicts_bootstrap_mean(frame):
    (tree,) = fit_forest(frame, [], "a", replace(SETTINGS, n_trees=1)).trees
    assert list(tree) == [1]
    assert tree[1].value == pytest.approx(5.5, abs=0.5)


def test_training_routes_missing_values_to_right_child(frame):
    with_missing = F.expr("CASE WHEN a < 9 THEN a WHEN a = 9 THEN double('-inf') END")
    labelled = frame.withColumns({"x": with_missing, "high": F.expr("double(a > 3)")})
    (tree,) = fit_forest(
        labelled, ["x"], "high", ForestSettings(n_trees=1, max_depth=1)
    ).trees
    assert (tree[1].threshold, tree[2].value, tree[3].value) == pytest.approx(
        (3.5, 0, 1)
    )


def test_both_scorers_match_reference_tree_traversal(frame, forest, monkeypatch):
    missing_expr = "CASE a WHEN 0 THEN double('-inf') WHEN 1 THEN double('nan') WHEN 2 THEN NULL ELSE a END"
    inputs = (
        frame.withColumn("a", F.expr(missing_expr))
        .withColumn("b", F.col("b") + 0.5)
        .drop("c")
    )
    scored = []
    for max_sql_splits in (0, 1000):
        monkeypatch.setattr(scoring, "MAX_SQL_SPLITS", max_sql_splits)
        scored.append(
            to_pandas(add_predictions(inputs, {"p": forest, "none": Forest()}))
        )
    expected = [
        np.mean([brute_force.predict_tree(tree, row) for tree in forest.trees])
        for row in scored[0].to_dict("records")
    ]
    assert scored[0].equals(scored[1])
    assert list(scored[0].p) == pytest.approx(expected, rel=1e-14)
    assert scored[0].none.isna().all()


def test_out_of_bag_scores_use_exactly_the_trees_not_trained_on_the_row(
    frame, rows, forest
):
    scorers = {
        "p": OutOfBagScorer(forest),
        "n": OutOfBagScorer(forest, count_only=True),
    }
    counts = np.stack(
        [bootstrap_counts(rows.key.values, 42, tree_no) for tree_no in range(4)], axis=1
    )
    assert list(counts[np.isfinite(rows.y)].sum(axis=0)) == [
        t[1].n_samples for t in forest.trees
    ]
    for row in add_predictions(frame, scorers).collect():
        oob_trees = [
            tree for tree, count in zip(forest.trees, counts[row.id]) if count == 0
        ]
        values = [brute_force.predict_tree(tree, row.asDict()) for tree in oob_trees]
        assert row.n == len(oob_trees)
        assert row.p == (pytest.approx(np.mean(values), rel=1e-14) if values else None)


def test_node_table_round_trip_preserves_trees_and_importances(spark, forest):
    nodes = build_node_table(spark, {"y": forest})
    assert load_forests(nodes)["y"].trees == forest.trees
    importances = dict(
        compute_importances(nodes).select("feature", "importance").collect()
    )
    assert importances == pytest.approx(forest.importances())


def test_exact_tree_finds_the_best_split_of_pure_noise(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 30})
    rng = np.random.default_rng(9)
    noise = pd.DataFrame(
        {"wide": rng.normal(size=400), "narrow": 1000 + rng.random(400)}
    )
    features = noise.assign(copy=noise.narrow, constant=1.0, empty=np.nan)
    labels = rng.normal(size=400)
    df = spark.createDataFrame(pa.Table.from_pandas(features.assign(y=labels)))
    tree = grow_best_first(df, list(features), "y", max_leaves=3)
    assert_same_trees(
        [tree], [brute_force.fit_best_first_tree(features, labels, max_leaves=3)]
    )


def test_exact_tree_stops_when_no_split_has_gain(frame):
    assert list(
        grow_best_first(frame.withColumn("y", F.lit(0.1)), FEATURES, "y", 4)
    ) == [1]
    assert grow_best_first(frame.where("id < 0"), FEATURES, "y", 4) == {}


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"max_depth": 31}, {"max_leaves": 1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        replace(SETTINGS, **wrong)

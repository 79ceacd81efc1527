"""Tests for the generic operators, using inputs small enough to verify by hand or by brute force."""

import random
from math import inf, nan

import numpy as np
import pytest

from spinweave.operators.components import connected_components
from spinweave.operators.encoding import CategoryEncoder
from spinweave.operators.group_statistics import GroupStatistic, add_group_statistics
from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING, lookup, get_latest_per_key
from spinweave.operators.narrowing import choose_downcast_types, narrow
from spinweave.operators.ordering import add_row_numbers
from spinweave.operators.profiling import (
    compute_correlations,
    compute_histograms,
    summarize,
)
from spinweave.operators.quantiles import QUARTILES, exact_quantiles
from spinweave.operators.scaling import NullImputer, Standardizer
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING, create_local_table
from tests import brute_force


def column(spark, values, data_type="double"):
    return create_local_table(spark, [(value,) for value in values], f"v {data_type}")


def collect_column(df, name="v"):
    return [row[name] for row in df.collect()]


@pytest.mark.parametrize("max_rows", [100, 3, 0], ids=["windows", "mixed", "joins"])
def test_group_statistics_skip_missing_values_and_null_keys(spark, configure, max_rows):
    configure({MAX_GROUP_ROWS_SETTING: max_rows, MAX_LOCAL_ROWS_SETTING: max_rows})
    rows = [
        (0, "m", "a", 5.0),
        (1, "m", "a", 13.0),
        (2, "m", "a", 12.0),
        (3, "m", "b", 12.0),
        (4, "m", None, 1.0),
        (5, "n", "a", 0.0),
        (6, "n", "a", nan),
    ]
    statistics = [
        GroupStatistic("size", ("key",), "count", "id"),
        GroupStatistic("mean", ("key",), "mean", "v", ("diff", "div")),
        GroupStatistic("std", ("key",), "std", "v"),
        GroupStatistic("lowest", (), "min", "v"),
    ]
    df = create_local_table(spark, rows, "id int, unit string, key string, v double")
    actual = (
        add_group_statistics(df, ["unit"], statistics, "id").orderBy("id").collect()
    )
    std = pytest.approx(19**0.5)
    assert [row[4:] for row in actual] == [
        (3, 10, 5, 2, std, 1),
        (3, 10, -3, 10 / 13, std, 1),
        (3, 10, -2, 10 / 12, std, 1),
        (1, 12, 0, 1, None, 1),
        (None, None, None, None, None, 1),
        (2, 0, 0, None, None, 0),
        (2, 0, None, None, None, 0),
    ]


def test_group_statistics_are_identical_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 7 unit", "id % 3 a", "id % 2 b", "tan(id) v"
    )
    statistics = [GroupStatistic(f"std_{key}", (key,), "std", "v") for key in "ab"]
    baseline, shuffled = (
        sorted(add_group_statistics(input_df, ["unit"], statistics, "id").collect())
        for input_df in (df, df.repartition(5).sortWithinPartitions("v"))
    )
    assert baseline == shuffled


def test_lookup_matches_across_integer_widths_but_not_on_null(spark):
    df = create_local_table(
        spark, [("a", 1), ("b", None), ("c", 3)], "name string, key int"
    )
    words = [(1, "one"), (None, "none"), (2**40, "far")]
    lookup_df = create_local_table(spark, words, "key bigint, word string")
    actual = lookup(df, lookup_df.repartition(2), ["key"])
    assert sorted(actual.collect()) == [
        ("a", 1, "one"),
        ("b", None, None),
        ("c", 3, None),
    ]


def test_get_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [("a", None, 1.0), ("a", 2, None), ("a", 1, 3.0), ("b", None, 4.0)]
    df = create_local_table(spark, rows, "key string, at int, v double")
    latest_df = get_latest_per_key(df, ["key"], ["at"])
    assert sorted(latest_df.collect()) == [("a", 2, None), ("b", None, 4.0)]


@pytest.mark.parametrize("max_rows", [100_000, 5], ids=["two scans", "every level"])
def test_exact_quantiles_match_numpy_on_edge_case_distributions(
    spark, configure, max_rows
):
    configure({MAX_GROUP_ROWS_SETTING: max_rows})
    rng = np.random.default_rng(1)
    groups = {
        "by hand": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.0],
        "mostly zero": [*[0.0, -0.0] * 100, *rng.normal(size=150)],
        "neighbouring doubles": 1 + np.arange(301) * 2.0**-52,
        "all magnitudes": [
            *rng.choice([-1, 1], 300) * 10 ** rng.uniform(-300, 300, 300),
            5e-324,
        ],
        "tight cluster": -1e9 + rng.normal(size=400),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_table(
        spark, [*rows, ("single", None), ("empty", None)], "g string, value double"
    )
    actual = {row.g: row for row in exact_quantiles(df, ["g"], QUARTILES).collect()}
    assert actual.keys() == groups.keys()
    assert actual["by hand"][1:] == (4, 1.75, 2.5, 4.75)
    for name, values in groups.items():
        expected = np.quantile(values, list(QUARTILES.values()))
        assert actual[name][1:] == pytest.approx(
            (len(values), *expected), rel=1e-15, abs=0
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = [f"{number:x}" for number in range(500)]
    numbered = add_row_numbers(column(spark, names, "string"), ["v"], "number")
    assert dict(numbered.collect()) == {name: i for i, name in enumerate(sorted(names))}


@pytest.mark.parametrize("max_local_rows", [100, 2], ids=["local", "distributed"])
def test_encoder_orders_categories_by_code_point_not_frequency(
    spark, configure, max_local_rows
):
    configure({MAX_LOCAL_ROWS_SETTING: max_local_rows})
    categories = ["b", "b", "\U0001d6fc", "～", "B", "", None]
    encoder = CategoryEncoder.fit(column(spark, categories, "string"), "v")
    codes = dict(
        encoder.transform(
            column(spark, [*categories, "new"], "string"), "v", "c"
        ).collect()
    )
    assert codes == {
        "": 0,
        "B": 1,
        "b": 2,
        "～": 3,
        "\U0001d6fc": 4,
        None: None,
        "new": None,
    }


def test_imputer_fills_nulls_with_maximum_or_interpolated_median(spark):
    df = column(spark, [1.0, 2.0, 3.0, 10.0, None, None])
    summaries = summarize(df, ["v"])
    assert collect_column(NullImputer.with_maxima(summaries).transform(df))[-1] == 10
    median_imputer = NullImputer.fit_medians(df, ["v"])
    assert collect_column(median_imputer.transform(df)) == [1, 2, 3, 10, 2.5, 2.5]
    recomputed = summarize(median_imputer.transform(df), ["v"])["v"]
    assert vars(median_imputer.transform_summaries(summaries)["v"]) == pytest.approx(
        vars(recomputed)
    )


def test_standardizer_uses_population_stddev(spark):
    df = create_local_table(
        spark, [(1.0, 0.1, None), (3.0, 0.1, None)], "a double, b double, c double"
    )
    scaled = Standardizer.from_summaries(summarize(df, df.columns)).transform(df)
    assert scaled.collect() == [(-1, 0, 0), (1, 0, 0)]


def test_histograms_include_empty_bins_and_the_maximum(spark):
    rows = [(0.0, 7.0, nan), (1.0, 7.0, None), (10.0, inf, -inf)]
    df = create_local_table(spark, rows, "spread double, constant double, empty double")
    bins = compute_histograms(df, df.columns, 5).orderBy("column_name", "bin").collect()
    assert [row.n_values for row in bins] == [0, 0, 2, 0, 0, 2, 0, 0, 0, 1]
    assert (bins[0].lower_edge, bins[4].upper_edge, bins[9].upper_edge) == (
        6.5,
        7.5,
        10,
    )


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    rows = [(1.0, 0.1, 6.0), (2.0, 0.1, 4.0), (3.0, 0.1, 2.0), (4.0, 9.0, inf)]
    df = create_local_table(spark, rows, "a double, b double, y double")
    actual = sorted(compute_correlations(df, ["a", "b"], ["y"]).collect())
    assert actual == [("a", "y", 3, pytest.approx(-1)), ("b", "y", 3, None)]


def test_downcasting_requires_values_strictly_within_type_bounds(spark):
    rows = [
        (-127, 0, -128, 0, 2**31 - 1, None, 0.5, "a"),
        (126, 127, 0, 32767, 0, None, 1.0, "b"),
    ]
    schema = "a bigint, b bigint, c int, d bigint, e bigint, f int, g double, h string"
    df = create_local_table(spark, rows, schema)
    downcast_df = narrow(df, choose_downcast_types(df))
    types = [data_type for _, data_type in downcast_df.dtypes]
    assert types == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "int",
        "double",
        "string",
    ]
    assert downcast_df.collect() == rows


@pytest.mark.parametrize("max_rows", [100_000, 60], ids=["in tasks", "by contraction"])
def test_connected_components_match_brute_force(spark, configure, max_rows):
    configure({MAX_GROUP_ROWS_SETTING: max_rows})
    rng = random.Random(3)
    path = rng.sample(range(-(2**61), 2**61), 400)
    edges = [
        *(("long chain", a, b) for a, b in zip(path, path[1:])),
        *(("star", 1000, leaf) for leaf in range(150)),
        *(("sparse", rng.randrange(300), rng.randrange(300)) for _ in range(170)),
        *[("one edge many times", 2, 1), ("loops", 4, 4)] * 70,
        ("tiny", 5, 5),
        ("tiny", 2, 1),
    ]
    df = create_local_table(spark, edges, "g string, first bigint, second bigint")
    actual = connected_components(df, ["g"], "first", "second").collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force.components(edges))

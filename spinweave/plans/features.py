"""Jobs that build and profile the pair features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinweave.molecules.features import MODEL_FEATURES, add_features
from spinweave.molecules.pairs import (
    LABELS,
    SPLITS,
    TRAIN_ONLY,
    read_pairs,
    read_pairs_and_atoms,
)
from spinweave.molecules.preparation import PreparedPairs, fit_encoding
from spinweave.operators.narrowing import choose_downcast_types, narrow
from spinweave.operators.profiling import (
    compute_correlations,
    describe,
    describe_columns,
    summarize_by,
)
from spinweave.operators.scaling import NullImputer
from spinweave.plans.reporting import fixed_size
from spinweave.session import run_concurrently
from spinweave.sources.scratch import create_local_table, resolve_output_folder
from spinweave.sources.tables import read_table
from spinweave.sources.versions import publish_parquet


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add geometry features and 53 within-molecule aggregate features to each pair.

    Aggregates are computed within a split, grouped by molecule and, in turn, by first atom,
    second atom, second atom's element, bond count and coupling type.
    """
    return add_features(*read_pairs_and_atoms(spark, folder, with_terms=True))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 51 numeric model features, with the type encoded and nulls not yet imputed."""
    encoded, _ = fit_encoding(*read_pairs_and_atoms(spark, folder))
    return encoded.drop(*LABELS)


@fixed_size
def narrow_numeric(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Downcast each split's features to the smallest integer types and return the chosen types.

    The tables are written to `<output>/narrowed_train` and `<output>/narrowed_test`.
    """
    output = resolve_output_folder(spark, output)
    structures = read_table(spark, folder, "structures")

    def downcast_and_publish(split: str) -> list[tuple]:
        pairs = read_pairs(spark, folder, [split], with_terms=split == "train").drop(
            "split"
        )
        features = add_features(pairs, structures)
        downcasts = choose_downcast_types(features)
        publish_parquet(narrow(features, downcasts), f"{output}/narrowed_{split}")
        return [(split, *downcast) for downcast in downcasts]

    train_rows, test_rows = run_concurrently(
        spark, *(partial(downcast_and_publish, split) for split in SPLITS)
    )
    return create_local_table(
        spark,
        train_rows + test_rows,
        "split string, column_name string, from_type string, to_type string, "
        "min_value bigint, max_value bigint",
    )


@fixed_size
def column_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Return each numeric column's finite range and missing count per split, before imputation."""
    features = pair_features(spark, folder).drop("id")
    numeric_columns = [
        name for name, data_type in features.dtypes if data_type != "string"
    ]
    summaries = summarize_by(features, numeric_columns, "split")
    return create_local_table(
        spark,
        [
            (
                split,
                name,
                summary.n_values,
                summary.n_missing,
                summary.minimum,
                summary.maximum,
            )
            for split in SPLITS
            for name, summary in summaries[split].items()
            if split == "train" or name not in LABELS
        ],
        "split string, column_name string, n_values bigint, n_missing bigint, "
        "min_value double, max_value double",
    )


@fixed_size
def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, stddev, range and exact quartiles of each prepared train feature."""
    prepared = PreparedPairs.read(spark, folder, TRAIN_ONLY)
    return describe_columns(prepared.train_without_moments(), MODEL_FEATURES)


@fixed_size
def approx_describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each prepared train feature with approximate quartiles, which need one scan."""
    prepared = PreparedPairs.read(spark, folder, TRAIN_ONLY)
    return describe(prepared.train, prepared.train_summaries, exact=False)


@fixed_size
def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each prepared train feature with the coupling constant and each contribution."""
    prepared = PreparedPairs.read(spark, folder, TRAIN_ONLY, with_terms=True)
    return compute_correlations(
        prepared.train_without_moments(), MODEL_FEATURES, LABELS
    )


@fixed_size
def split_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each prepared feature's train-to-test mean shift, in train standard deviations."""
    raw_summaries = summarize_by(
        select_features(spark, folder), MODEL_FEATURES, "split"
    )
    imputed_summaries = NullImputer.with_maxima(
        raw_summaries["train"]
    ).transform_summaries(raw_summaries["train"])
    rows = []
    for name in MODEL_FEATURES:
        train = imputed_summaries[name]
        test = raw_summaries["test"][name]
        missing_rate = test.n_missing / test.n_rows if test.n_rows else None
        shift = (
            (test.mean - train.mean) / train.std
            if train.std and test.n_values
            else None
        )
        rows.append(
            (name, train.mean, train.std, test.mean, test.std, missing_rate, shift)
        )
    return create_local_table(
        spark,
        rows,
        "feature string, train_mean double, train_std double, test_mean double, test_std double, "
        "test_gap_share double, shift double",
    )

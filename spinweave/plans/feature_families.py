"""Jobs that each build one family of pair features, for models that need only a subset.

Each job selects from the full feature plan, and Spark prunes the unused joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinweave.molecules.features import add_geometry
from spinweave.molecules.pairs import read_pairs
from spinweave.plans.features import pair_features
from spinweave.sources.tables import read_table


def _select_feature_family(features: DataFrame, pattern: str) -> DataFrame:
    return features.select("split", "id", features.colRegex(f"`{pattern}`"))


def pair_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Add the distance, squared offset per axis and bond count to each pair."""
    pairs = read_pairs(spark, folder, with_terms=True)
    return add_geometry(pairs, read_table(spark, folder, "structures"))


def group_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the molecule-level pair count and mean, min and max distance for each pair."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_(couples|dist_.*)"
    )


def endpoint_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Count, for each pair, the pairs that share its first atom and those that share its second."""
    return _select_feature_family(
        pair_features(spark, folder), "atom_[01]_couples_count"
    )


def partner_coordinate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return coordinate statistics of the atoms coupled to each pair's first atom."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_atom_index_0_[xyz]_1_.*"
    )


def source_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return distance statistics for each pair, grouped by molecule and first atom."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_atom_index_0_dist_.*"
    )


def partner_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return distance statistics for each pair, grouped by molecule and second atom."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_atom_index_1_dist_.*"
    )


def element_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return distance statistics for each pair, grouped by molecule and second atom's element."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_atom_1_dist_.*"
    )


def type_prefix_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return distance statistics for each pair, grouped by molecule and bond count."""
    return _select_feature_family(
        pair_features(spark, folder), "molecule_type_0_dist_.*"
    )


def type_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return distance statistics for each pair, grouped by molecule and coupling type."""
    return _select_feature_family(pair_features(spark, folder), "molecule_type_dist_.*")

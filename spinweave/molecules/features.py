"""Atom pair features: geometry and statistics relative to the other pairs in the molecule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.functions.numeric import squared_offset
from spinweave.molecules.pairs import AXES, attach_distance
from spinweave.operators.group_statistics import (
    DetailJoin,
    GroupStatistic,
    add_group_statistics,
)
from spinweave.operators.joins import Join, lookup

_NO_CONTRASTS = ()
_DIFF = ("diff",)
_DIFF_AND_RATIO = ("diff", "div")


def _statistics_by_key(
    key: str, value_col: str, **contrasts_by_aggregate: tuple[str, ...]
) -> list[GroupStatistic]:
    """Define aggregates of `value_col` per molecule and `key`, with optional diffs and ratios."""
    # `type` determines `type_0`. Grouping by both lets the two groupings share a sort.
    group_cols = ("type_0", "type") if key == "type" else (key,)
    return [
        GroupStatistic(
            f"molecule_{key}_{value_col}_{aggregate}",
            group_cols,
            aggregate,
            value_col,
            contrasts,
        )
        for aggregate, contrasts in contrasts_by_aggregate.items()
    ]


GROUP_STATISTICS = (
    GroupStatistic("molecule_couples", (), "count", "id"),
    GroupStatistic("molecule_dist_mean", (), "mean", "dist"),
    GroupStatistic("molecule_dist_min", (), "min", "dist"),
    GroupStatistic("molecule_dist_max", (), "max", "dist"),
    GroupStatistic("atom_0_couples_count", ("atom_index_0",), "count", "id"),
    GroupStatistic("atom_1_couples_count", ("atom_index_1",), "count", "id"),
    *_statistics_by_key("atom_index_0", "x_1", std=_NO_CONTRASTS),
    *_statistics_by_key(
        "atom_index_0", "y_1", mean=_DIFF_AND_RATIO, max=_DIFF, std=_NO_CONTRASTS
    ),
    *_statistics_by_key("atom_index_0", "z_1", std=_NO_CONTRASTS),
    *_statistics_by_key(
        "atom_index_0",
        "dist",
        mean=_DIFF_AND_RATIO,
        max=_DIFF_AND_RATIO,
        min=_DIFF_AND_RATIO,
        std=_DIFF_AND_RATIO,
    ),
    *_statistics_by_key(
        "atom_index_1",
        "dist",
        mean=_DIFF_AND_RATIO,
        max=_DIFF_AND_RATIO,
        min=_DIFF_AND_RATIO,
        std=_DIFF_AND_RATIO,
    ),
    *_statistics_by_key(
        "atom_1", "dist", mean=_NO_CONTRASTS, min=_DIFF_AND_RATIO, std=_DIFF
    ),
    *_statistics_by_key("type_0", "dist", std=_DIFF),
    *_statistics_by_key(
        "type",
        "dist",
        mean=_DIFF_AND_RATIO,
        max=_NO_CONTRASTS,
        min=_NO_CONTRASTS,
        std=_DIFF,
    ),
)

# The 51 model inputs, in feature index order.
MODEL_FEATURES = (
    "molecule_atom_index_0_dist_min",
    "molecule_atom_index_0_dist_max",
    "molecule_atom_index_1_dist_min",
    "molecule_atom_index_0_dist_mean",
    "molecule_atom_index_0_dist_std",
    "dist",
    "molecule_atom_index_1_dist_std",
    "molecule_atom_index_1_dist_max",
    "molecule_atom_index_1_dist_mean",
    "molecule_atom_index_0_dist_max_diff",
    "molecule_atom_index_0_dist_max_div",
    "molecule_atom_index_0_dist_std_diff",
    "molecule_atom_index_0_dist_std_div",
    "atom_0_couples_count",
    "molecule_atom_index_0_dist_min_div",
    "molecule_atom_index_1_dist_std_diff",
    "molecule_atom_index_0_dist_mean_div",
    "atom_1_couples_count",
    "molecule_atom_index_0_dist_mean_diff",
    "molecule_couples",
    "atom_index_1",
    "molecule_dist_mean",
    "molecule_atom_index_1_dist_max_diff",
    "molecule_atom_index_0_y_1_std",
    "molecule_atom_index_1_dist_mean_diff",
    "molecule_atom_index_1_dist_std_div",
    "molecule_atom_index_1_dist_mean_div",
    "molecule_atom_index_1_dist_min_diff",
    "molecule_atom_index_1_dist_min_div",
    "molecule_atom_index_1_dist_max_div",
    "molecule_atom_index_0_z_1_std",
    "y_0",
    "molecule_type_dist_std_diff",
    "molecule_atom_1_dist_min_diff",
    "molecule_atom_index_0_x_1_std",
    "molecule_dist_min",
    "molecule_atom_index_0_dist_min_diff",
    "molecule_atom_index_0_y_1_mean_diff",
    "molecule_type_dist_min",
    "molecule_atom_1_dist_min_div",
    "atom_index_0",
    "molecule_dist_max",
    "molecule_atom_1_dist_std_diff",
    "molecule_type_dist_max",
    "molecule_atom_index_0_y_1_max_diff",
    "molecule_type_0_dist_std_diff",
    "molecule_type_dist_mean_diff",
    "molecule_atom_1_dist_mean",
    "molecule_atom_index_0_y_1_mean_div",
    "molecule_type_dist_mean_div",
    "type",
)


def add_geometry(
    pairs: DataFrame, structures: DataFrame, join: Join = lookup
) -> DataFrame:
    """Add both atoms, `dist`, the squared offset per axis, and the type's first character."""
    offsets = {
        f"dist_{axis}": squared_offset(f"{axis}_0", f"{axis}_1") for axis in AXES
    }
    type_prefix = {"type_0": F.substring("type", 1, 1)}
    return attach_distance(pairs, structures, join).withColumns(offsets | type_prefix)


def add_features(pairs: DataFrame, structures: DataFrame) -> DataFrame:
    """Add the geometry and the 53 group statistic columns, computed per `split` if present."""
    group_cols = [name for name in ("molecule_name", "split") if name in pairs.columns]
    geometry_join = DetailJoin(structures, add_geometry)
    return add_group_statistics(
        pairs, group_cols, GROUP_STATISTICS, "id", geometry_join
    )

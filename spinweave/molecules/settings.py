"""Settings for the stacked model and its hyperparameter search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any, NamedTuple

from spinweave.forests.training import ForestSettings, ForestTask
from spinweave.molecules.pairs import LABEL

# Default forest hyperparameters, keyed by target.
DEFAULT_FORESTS = {
    "fc": ForestSettings(n_trees=20, max_leaves=3, max_depth=6, max_features=7),
    "sd": ForestSettings(n_trees=7, max_leaves=3, max_depth=8, max_features=5),
    "pso": ForestSettings(n_trees=7, max_leaves=3, max_depth=5, max_features=5),
    "dso": ForestSettings(n_trees=5, max_leaves=3, max_depth=5),
    LABEL: ForestSettings(n_trees=2, max_leaves=4, max_depth=2, max_features=2),
}
# Defaults for hyperparameters that a grid does not vary: the square root of the feature count, and
# MLlib's default depth.
DEFAULT_FEATURES = 8
DEFAULT_DEPTH = 5


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values for an exhaustive grid search. None selects the default value."""

    n_trees: Sequence[int] = (30, 40)
    max_features: Sequence[int | None] = (None,)
    max_depth: Sequence[int | None] = (None,)


DEFAULT_GRIDS = (
    ParamGrid(),
    ParamGrid(max_features=(8, 16)),
    ParamGrid(max_depth=(2, 6)),
    ParamGrid(max_features=(8, 16), max_depth=(2, 6)),
)


class Candidate(NamedTuple):
    grid_no: int
    n_trees: int
    max_features: int | None
    max_depth: int | None

    @property
    def forest(self) -> ForestSettings:
        max_depth = self.max_depth or DEFAULT_DEPTH
        max_features = self.max_features or DEFAULT_FEATURES
        return ForestSettings(
            self.n_trees, max_depth=max_depth, max_features=max_features
        )


@dataclass(frozen=True)
class ModelSettings:
    """Per-target forest settings, cross-validation fold count, search grids and the PCA explained
    variance threshold. Omitted targets use their default forest settings.
    """

    forests: Mapping[str, ForestSettings] = field(default_factory=dict)
    n_folds: int = 3
    grids: Sequence[ParamGrid] = DEFAULT_GRIDS
    explained_variance: float = 0.90

    def __post_init__(self) -> None:
        if unknown_targets := self.forests.keys() - DEFAULT_FORESTS.keys():
            raise ValueError(
                f"there is no forest for {', '.join(sorted(unknown_targets))}"
            )
        if self.n_folds < 2 or not 0 < self.explained_variance < 1:
            raise ValueError(
                "n_folds must be at least 2, and explained_variance between 0 and 1"
            )
        object.__setattr__(self, "forests", {**DEFAULT_FORESTS, **self.forests})

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> ModelSettings:
        """Deserialize the output of `dataclasses.asdict`, using defaults for omitted settings."""
        forests = {
            name: ForestSettings(**params)
            for name, params in config.get("forests", {}).items()
        }
        grids = (
            [ParamGrid(**grid) for grid in config["grids"]]
            if "grids" in config
            else DEFAULT_GRIDS
        )
        return cls(**{**config, "forests": forests, "grids": grids})

    def tasks(self, *targets: str) -> dict[str, ForestTask]:
        return {target: ForestTask(target, self.forests[target]) for target in targets}

    def candidates(self) -> list[Candidate]:
        return [
            Candidate(grid_no, *params)
            for grid_no, grid in enumerate(self.grids, start=1)
            for params in product(grid.n_trees, grid.max_features, grid.max_depth)
        ]

    def with_all_forests(self, forest_settings: ForestSettings) -> ModelSettings:
        return replace(self, forests=dict.fromkeys(self.forests, forest_settings))

"""Score atom pairs with pretrained forests supplied as a node table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.forests.model import Forest, load_forests
from spinweave.forests.scoring import add_predictions
from spinweave.molecules.features import MODEL_FEATURES, add_features
from spinweave.molecules.pairs import LABEL, TERMS
from spinweave.sources.tables import read_table

TARGETS = (*TERMS, LABEL)

# Supplied forests split on unscaled, unimputed features and include no encoding for `type`.
SPLIT_FEATURES = tuple(name for name in MODEL_FEATURES if name != "type")


def read_forests(
    spark: SparkSession, folder: str, targets: Sequence[str] = TARGETS
) -> dict[str, Forest]:
    """Read the forests in `saved_forests`, using an empty forest for any missing target."""
    nodes_df = read_table(spark, folder, "saved_forests").where(
        F.col("target").isin(list(targets))
    )
    forests = load_forests(nodes_df)
    return {target: forests.get(target, Forest()) for target in targets}


def read_final_forest(spark: SparkSession, folder: str) -> Forest:
    return read_forests(spark, folder, [LABEL])[LABEL]


def predict_targets(features_df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add `pred_<target>` for each forest to a table of unscaled, unimputed features."""
    forests_by_output_col = {
        f"pred_{target}": forest for target, forest in forests.items()
    }
    return add_predictions(features_df, forests_by_output_col, SPLIT_FEATURES)


def score_pairs(pairs: DataFrame, structures: DataFrame, forest: Forest) -> DataFrame:
    """Add the features and one forest's `prediction` to raw pairs."""
    return add_predictions(
        add_features(pairs, structures), {"prediction": forest}, SPLIT_FEATURES
    )

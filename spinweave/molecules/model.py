"""Two-level stacked model for the scalar coupling constant.

The four contributions sum to the constant but are known only for training pairs. One forest per
contribution therefore predicts them for every pair, and a final forest uses those predictions
along with the original features.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from spinweave.forests.model import Forest, load_forests, build_node_table
from spinweave.forests.scoring import Scorer, add_predictions
from spinweave.forests.training import fit_forests
from spinweave.molecules.features import MODEL_FEATURES, add_features
from spinweave.molecules.pairs import LABEL, TERMS
from spinweave.molecules.preparation import (
    FeatureScaling,
    PreparedPairs,
    encode_features,
    load_type_codes,
    save_type_codes,
)
from spinweave.molecules.settings import ModelSettings
from spinweave.operators.columns import with_expressions
from spinweave.operators.encoding import CategoryEncoder
from spinweave.operators.profiling import summarize
from spinweave.operators.scaling import Standardizer
from spinweave.session import run_concurrently
from spinweave.sources import files
from spinweave.sources.scratch import create_local_table, materialize
from spinweave.sources.tables import read_table
from spinweave.sources.versions import (
    COMPLETION_MARKER,
    get_latest_version,
    new_version,
)

MIN_IMPORTANCE_PERCENT = 1.5
# Up to this many tree splits, rescoring on every scan is cheaper than materializing the wide table.
MAX_RERUN_SPLITS = 500

PREDICTED_TERMS = {term: f"pred_{term}" for term in TERMS}
STACKED_FEATURES = (*MODEL_FEATURES, *PREDICTED_TERMS.values())


def predict_terms(scaled_df: DataFrame, forests: Mapping[str, Scorer]) -> DataFrame:
    """Add `pred_<term>` for each of the four forests."""
    return add_predictions(
        scaled_df, {PREDICTED_TERMS[term]: forests[term] for term in TERMS}
    )


def predict_for_fitting(
    scaled_train: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Run `predict_terms` and materialize the result for reuse, unless the forests are small."""
    predictions_df = predict_terms(scaled_train, forests)
    is_cheap = (
        sum(len(forest.splits) for forest in forests.values()) <= MAX_RERUN_SPLITS
    )
    return predictions_df if is_cheap else materialize(predictions_df)


@dataclass(frozen=True)
class ComponentModels:
    """The four base forests and a scaler fitted on their training predictions."""

    forests: Mapping[str, Forest]
    scaler: Standardizer

    @classmethod
    def fit(cls, scaled_train: DataFrame, settings: ModelSettings) -> ComponentModels:
        forests = fit_forests(scaled_train, MODEL_FEATURES, settings.tasks(*TERMS))
        return cls.from_predictions(forests, predict_terms(scaled_train, forests))

    @classmethod
    def from_predictions(
        cls, forests: Mapping[str, Forest], predictions_df: DataFrame
    ) -> ComponentModels:
        summaries = summarize(predictions_df, list(PREDICTED_TERMS.values()))
        return cls(forests, Standardizer.from_summaries(summaries))

    def stack(self, scaled_df: DataFrame) -> DataFrame:
        """Append the standardized predictions to complete the 55 stacked features."""
        return self.scaler.transform(predict_terms(scaled_df, self.forests))


def fit_stacked_forests(
    scaled_train: DataFrame, settings: ModelSettings
) -> tuple[ComponentModels, Forest]:
    """Fit the component forests, then fit the final forest on the stacked features."""
    forests = fit_forests(scaled_train, MODEL_FEATURES, settings.tasks(*TERMS))
    predictions_df = predict_for_fitting(scaled_train, forests)
    components = ComponentModels.from_predictions(forests, predictions_df)
    stacked_df = components.scaler.transform(predictions_df)
    return (
        components,
        fit_forests(stacked_df, STACKED_FEATURES, settings.tasks(LABEL))[LABEL],
    )


def final_importances(spark: SparkSession, final_forest: Forest) -> DataFrame:
    """Return the final forest's feature importances, with contribution names in uppercase."""
    importances = final_forest.importances()
    names = (*MODEL_FEATURES, *(term.upper() for term in TERMS))
    rows = [
        (name, position, importances.get(column, 0.0))
        for position, (name, column) in enumerate(zip(names, STACKED_FEATURES), start=1)
    ]
    return create_local_table(
        spark, rows, "feature string, position int, importance double"
    )


@dataclass(frozen=True)
class CouplingModel:
    """Fitted pipeline that predicts coupling constants from raw atom pairs."""

    type_codes: CategoryEncoder
    scaling: FeatureScaling
    components: ComponentModels
    final: Forest
    settings: ModelSettings

    @classmethod
    def fit(cls, prepared: PreparedPairs, settings: ModelSettings) -> CouplingModel:
        """Fit on the train split, which must have been prepared with its contributions."""
        train_df = prepared.scaled_train
        scaling, models = run_concurrently(
            train_df.sparkSession,
            lambda: prepared.scaling,
            lambda: fit_stacked_forests(train_df, settings),
        )
        return cls(prepared.type_codes, scaling, *models, settings)

    def stack(self, encoded_df: DataFrame) -> DataFrame:
        """Transform encoded features into the 55 inputs of the final forest."""
        return self.components.stack(self.scaling.transform(encoded_df))

    def predict_encoded(
        self, encoded_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score encoded pairs and return `split`, `id`, the `keep` columns and `prediction`."""
        scored_df = add_predictions(self.stack(encoded_df), {"prediction": self.final})
        return scored_df.select("split", "id", *keep, "prediction")

    def predict_targets(self, encoded_df: DataFrame) -> DataFrame:
        """Return each pair's `split`, `id` and the unscaled `pred_<target>` of all five forests."""
        predictions_df = predict_terms(
            self.scaling.transform(encoded_df), self.components.forests
        )
        unscaled_cols = {f"unscaled_{name}": name for name in PREDICTED_TERMS.values()}
        stacked_df = self.components.scaler.transform(
            with_expressions(predictions_df, unscaled_cols)
        )
        scored_df = add_predictions(stacked_df, {f"pred_{LABEL}": self.final})
        restore_exprs = (f"{alias} AS {name}" for alias, name in unscaled_cols.items())
        return scored_df.selectExpr("split", "id", *restore_exprs, f"pred_{LABEL}")

    def predict(self, pairs: DataFrame, structures: DataFrame) -> DataFrame:
        """Encode and score raw pairs with a `split` column. Requires no labels or refitting.

        `unseen_type` flags pairs whose type is unknown to the encoder and is treated as missing.
        """
        features_df = add_features(pairs, structures).selectExpr(
            "*", "type IS NOT NULL AS typed"
        )
        encoded_df = encode_features(features_df, self.type_codes, keep=["typed"])
        flagged_df = encoded_df.selectExpr("*", "typed AND type IS NULL AS unseen_type")
        return self.predict_encoded(flagged_df, keep=["unseen_type"])

    def nodes(self, spark: SparkSession) -> DataFrame:
        return build_node_table(spark, {**self.components.forests, LABEL: self.final})

    def save(self, spark: SparkSession, root: str, name: str = "model") -> str:
        """Save every stage under `root`, in a folder whose name ends in epoch seconds."""
        with new_version(spark, root, f"{name}_{int(time.time())}") as version:
            save_type_codes(self.type_codes, version.path)
            self.scaling.save(spark, version.path)
            term_scaling = asdict(self.components.scaler)
            files.write_json(spark, f"{version.path}/term_scaling.json", term_scaling)
            files.write_json(
                spark, f"{version.path}/settings.json", asdict(self.settings)
            )
            self.nodes(spark).coalesce(1).write.parquet(
                f"{version.path}/saved_forests.parquet"
            )
        return version.path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CouplingModel:
        """Load the model version at `path`, or the latest version under it."""
        is_version = files.exists(spark, f"{path}/{COMPLETION_MARKER}")
        folder = path if is_version else get_latest_version(spark, path).path
        forests = load_forests(read_table(spark, folder, "saved_forests"))
        components = ComponentModels(
            {term: forests.get(term, Forest()) for term in TERMS},
            Standardizer(**files.read_json(spark, f"{folder}/term_scaling.json")),
        )
        return cls(
            load_type_codes(spark, folder),
            FeatureScaling.load(spark, folder),
            components,
            forests.get(LABEL, Forest()),
            ModelSettings.from_json(files.read_json(spark, f"{folder}/settings.json")),
        )

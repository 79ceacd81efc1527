"""Prepare atom pairs as model input: encode, impute and standardize the 51 features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinweave.functions.numeric import finite_sql
from spinweave.molecules.features import MODEL_FEATURES, add_features
from spinweave.molecules.pairs import LABELS, SPLITS, filter_split, read_pairs_and_atoms
from spinweave.operators.encoding import CODES_SCHEMA, CategoryEncoder
from spinweave.operators.profiling import Summaries, summarize
from spinweave.operators.scaling import NullImputer, Standardizer
from spinweave.session import run_concurrently
from spinweave.sources import files
from spinweave.sources.scratch import materialize, collect_or_materialize
from spinweave.sources.versions import list_complete_versions, new_version


def encode_features(
    features_df: DataFrame, type_codes: CategoryEncoder, keep: Sequence[str] = ()
) -> DataFrame:
    """Select split, id, `keep`, the model features and any labels from `add_features` output.

    `type` is replaced by its code. Features and labels are cast to double, null unless finite.
    """
    source_cols = {
        name: name for name in (*MODEL_FEATURES, *LABELS) if name in features_df.columns
    }
    source_cols["type"] = "type_code"
    numeric_exprs = [
        f"{finite_sql(f'double({source})')} AS {name}"
        for name, source in source_cols.items()
    ]
    encoded_df = type_codes.transform(features_df, "type", "type_code")
    return encoded_df.selectExpr("split", "id", *keep, *numeric_exprs)


def fit_encoding(
    pairs: DataFrame,
    structures: DataFrame,
    splits: Sequence[str] = SPLITS,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, CategoryEncoder]:
    """Fit the type encoder on all `pairs` and lazily encode the features of the given splits."""
    selected_pairs = pairs.where(F.col("split").isin(list(splits)))
    type_codes, features_df = run_concurrently(
        pairs.sparkSession,
        lambda: CategoryEncoder.fit(pairs, "type"),
        lambda: add_features(selected_pairs, structures),
    )
    return encode_features(features_df, type_codes, keep), type_codes


@dataclass(frozen=True)
class FeatureScaling:
    """Imputation and scaling parameters for encoded features, all fitted on the train split."""

    maxima: NullImputer
    medians: NullImputer
    scaler: Standardizer

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        """Impute nulls with the maxima in train rows and the medians in other rows, then scale."""
        train_df = self.maxima.transform(filter_split(encoded_df, "train"))
        non_train_df = self.medians.transform(
            encoded_df.where(F.col("split") != "train")
        )
        return self.scaler.transform(train_df.union(non_train_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {
            "maxima": self.maxima.values,
            "medians": self.medians.values,
            "means": self.scaler.means,
            "deviations": self.scaler.deviations,
        }
        files.write_json(spark, f"{folder}/feature_scaling.json", params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureScaling:
        params = files.read_json(spark, f"{folder}/feature_scaling.json")
        scaler = Standardizer(params["means"], params["deviations"])
        return cls(
            NullImputer(params["maxima"]), NullImputer(params["medians"]), scaler
        )


class PreparedPairs:
    """Materialized encoded features and the statistics computed from their train split.

    Train nulls are imputed with the feature's train maximum; test nulls remain until `scaling` is
    applied. Statistics are computed lazily, with one scan for maxima, means and standard deviations.
    """

    def __init__(self, encoded_df: DataFrame, type_codes: CategoryEncoder) -> None:
        self.encoded = encoded_df
        self.type_codes = type_codes
        self.unfilled_train = filter_split(encoded_df, "train")
        self.test = filter_split(encoded_df, "test")

    @classmethod
    def build(
        cls,
        pairs: DataFrame,
        structures: DataFrame,
        splits: Sequence[str] = SPLITS,
        keep: Sequence[str] = (),
    ) -> PreparedPairs:
        """Materialize the features of `splits` in scratch storage, retaining the `keep` columns."""
        encoded_df, type_codes = fit_encoding(pairs, structures, splits, keep)
        return cls(
            materialize(encoded_df, ["split"] if len(splits) > 1 else []), type_codes
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        splits: Sequence[str] = SPLITS,
        with_terms: bool = False,
    ) -> PreparedPairs:
        """Read the tables in `folder` and prepare them with `build`."""
        return cls.build(
            *read_pairs_and_atoms(spark, folder, with_terms=with_terms), splits
        )

    @cached_property
    def _unfilled_summaries(self) -> Summaries:
        return summarize(self.unfilled_train, MODEL_FEATURES)

    @property
    def maxima(self) -> NullImputer:
        return NullImputer.with_maxima(self._unfilled_summaries)

    @property
    def train_summaries(self) -> Summaries:
        return self.maxima.transform_summaries(self._unfilled_summaries)

    @property
    def scaler(self) -> Standardizer:
        return Standardizer.from_summaries(self.train_summaries)

    @cached_property
    def train(self) -> DataFrame:
        return self.maxima.transform(self.unfilled_train)

    def train_without_moments(self) -> DataFrame:
        """Return the same rows as `train` with a cheaper scan, for jobs that need only maxima."""
        maxima = NullImputer.fit_maxima(self.unfilled_train, MODEL_FEATURES)
        return maxima.transform(self.unfilled_train)

    @cached_property
    def scaled_train(self) -> DataFrame:
        return self.scaler.transform(self.train)

    def scaling_of(self, feature_cols: Sequence[str]) -> FeatureScaling:
        """Fit a scaling that imputes test nulls only in `feature_cols`, as medians are expensive."""
        medians = (
            NullImputer.fit_medians(self.train, feature_cols)
            if feature_cols
            else NullImputer({})
        )
        return FeatureScaling(self.maxima, medians, self.scaler)

    @cached_property
    def scaling(self) -> FeatureScaling:
        return self.scaling_of(MODEL_FEATURES)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaling.transform(self.encoded)


def save_type_codes(type_codes: CategoryEncoder, folder: str) -> None:
    codes_df = type_codes.codes
    (codes_df.coalesce(1) if codes_df.isLocal() else codes_df).write.parquet(
        f"{folder}/type_codes"
    )


def load_type_codes(spark: SparkSession, folder: str) -> CategoryEncoder:
    codes_df = spark.read.schema(CODES_SCHEMA).parquet(
        files.escape_glob(f"{folder}/type_codes")
    )
    return CategoryEncoder(collect_or_materialize(codes_df))


def save_features(
    features_df: DataFrame,
    type_codes: CategoryEncoder,
    root: str,
    label: str = "features",
) -> None:
    """Atomically save both splits' encoded features and their type codes."""
    spark = features_df.sparkSession
    with new_version(spark, root, label) as version:
        features_df.write.partitionBy("split").parquet(f"{version.path}/pairs")
        files.write_json(
            spark, f"{version.path}/schema.json", features_df.schema.jsonValue()
        )
        save_type_codes(type_codes, version.path)


def load_features(
    spark: SparkSession, root: str, label: str = "features"
) -> tuple[DataFrame, CategoryEncoder] | None:
    """Load the latest complete version with this label, or return None. Reads no source tables."""
    version_paths = [
        version.path
        for version in list_complete_versions(spark, root)
        if version.label == label
    ]
    if not version_paths:
        return None
    schema = StructType.fromJson(
        files.read_json(spark, f"{version_paths[-1]}/schema.json")
    )
    features_df = spark.read.schema(schema).parquet(
        files.escape_glob(f"{version_paths[-1]}/pairs")
    )
    return features_df.selectExpr(*schema.names), load_type_codes(
        spark, version_paths[-1]
    )

"""Null imputation and standardization, fitted once and applied to any DataFrame."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spinweave.functions.numeric import double_sql, quoted
from spinweave.operators.columns import with_expressions
from spinweave.operators.profiling import Summaries, column_quantiles


@dataclass(frozen=True)
class NullImputer:
    """Replaces nulls with one constant per column. Convert NaN and infinities to null first."""

    values: Mapping[str, float | None]

    @classmethod
    def with_maxima(cls, summaries: Summaries) -> NullImputer:
        return cls({name: summary.maximum for name, summary in summaries.items()})

    @classmethod
    def fit_maxima(cls, df: DataFrame, columns: Sequence[str]) -> NullImputer:
        maxima = df.selectExpr(*(f"max({quoted(name)})" for name in columns)).first()
        return cls(dict(zip(columns, maxima, strict=True)))

    @classmethod
    def fit_medians(
        cls, df: DataFrame, columns: Sequence[str], exact: bool = True
    ) -> NullImputer:
        quantiles_by_column = column_quantiles(df, columns, {"median": 0.5}, exact)
        return cls(
            {
                name: quantiles["median"]
                for name, quantiles in quantiles_by_column.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        impute_exprs = {
            name: f"coalesce({quoted(name)}, {double_sql(value)})"
            for name, value in self.values.items()
        }
        return with_expressions(df, impute_exprs)

    def transform_summaries(self, summaries: Summaries) -> Summaries:
        """Return the column summaries as they would be after `transform`."""
        return {
            name: summaries[name].after_filling(value)
            for name, value in self.values.items()
        }


@dataclass(frozen=True)
class Standardizer:
    """Subtracts each column's mean and divides by its population standard deviation.

    A column that was constant or empty at fit time is set to 0 in every row.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def from_summaries(cls, summaries: Summaries) -> Standardizer:
        return cls(
            {name: summary.mean for name, summary in summaries.items()},
            {name: summary.std for name, summary in summaries.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scale_exprs = dict.fromkeys(self.means, "0D")
        for name, std in self.deviations.items():
            if std and math.isfinite(std):
                centred = f"{quoted(name)} - {double_sql(self.means[name])}"
                scale_exprs[name] = f"({centred}) / {double_sql(std)}"
        return with_expressions(df, scale_exprs)

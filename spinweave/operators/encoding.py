"""Ordinal encoding of categorical columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.operators.joins import lookup
from spinweave.operators.ordering import add_row_numbers
from spinweave.sources.scratch import create_local_table, collect_or_materialize

CODES_SCHEMA = "category string, code int"


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes each category as its zero-based index in code point order.

    `codes` is a local table that is broadcast, unless the cardinality is too high.
    """

    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> CategoryEncoder:
        """Fit the encoder on the distinct non-null values of a string column."""
        categories = collect_or_materialize(
            df.select(F.col(column).alias("category")).dropna().distinct()
        )
        if categories.isLocal():
            sorted_categories = sorted(category for (category,) in categories.collect())
            rows = [(category, code) for code, category in enumerate(sorted_categories)]
            return cls(create_local_table(df.sparkSession, rows, CODES_SCHEMA))
        indexed_df = add_row_numbers(categories, ["category"], "code")
        return cls(indexed_df.withColumn("code", F.col("code").cast("int")))

    def transform(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Encode `column` into `output_col`. Null and unseen categories map to null."""
        codes = self.codes.toDF(column, output_col)
        if self.codes.isLocal():
            codes = F.broadcast(codes)
        return lookup(df, codes, [column])

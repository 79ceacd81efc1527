"""Helpers for projecting, renaming and unpivoting the columns of wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from spinweave.functions.numeric import finite_sql, quoted


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns from SQL expressions in a single projection."""
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs.update(
        (name, f"{expr} AS {quoted(name)}") for name, expr in expressions.items()
    )
    return df.selectExpr(*select_exprs.values())


def with_suffix(df: DataFrame, columns: Iterable[str], suffix: str) -> DataFrame:
    """Append `suffix` to the names of the given columns."""
    return df.withColumnsRenamed({name: name + suffix for name in columns})


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, the column's zero-based `position` and its `value`.

    Values are cast to double, null unless finite. Aggregating the long format by position needs a
    few functions where the wide format needs hundreds, so it stays within whole-stage code
    generation limits. Partial aggregation collapses the extra rows before any shuffle.
    """
    id_exprs = [quoted(name) for name in id_cols]
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    exploded_df = df.selectExpr(
        *id_exprs, f"posexplode_outer(array({values_sql})) AS (position, value)"
    )
    return exploded_df.selectExpr(
        *id_exprs, "position", f"{finite_sql('value')} AS value"
    )

"""Numeric expressions that treat null, NaN and infinite values as missing.

The `_sql` helpers return SQL strings. Tables here have 50 to 80 columns, and parsing one expression
per column is several times cheaper than building the same tree through the Column API.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return a SQL literal that round-trips to exactly this double."""
    if value is None:
        return "double(NULL)"
    number = float(value)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"


def finite_sql(expression: str) -> str:
    """Return SQL that replaces non-finite values with null.

    Spark orders NaN above infinity, so a single comparison covers both.
    """
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"


def difference_sql(statistic: str, value: str) -> str:
    """Return SQL for a group statistic minus the row's value."""
    return f"{statistic} - {value}"


def ratio_sql(statistic: str, value: str) -> str:
    """Return SQL for a group statistic divided by the row's value, or null if the value is 0."""
    return f"try_divide({statistic}, {value})"


def finite(name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return F.expr(finite_sql(quoted(name)))


def all_finite(*names: str) -> Column:
    """Return whether all the given columns are finite. The result is never null."""
    return F.expr(
        " AND ".join(f"(abs({quoted(name)}) < double('inf')) IS TRUE" for name in names)
    )


def _squared_offset_sql(start_col: str, end_col: str) -> str:
    offset = f"({quoted(start_col)} - {quoted(end_col)})"
    return f"{offset} * {offset}"


def squared_offset(start_col: str, end_col: str) -> Column:
    """Return the squared distance along one axis, or null if it is not finite."""
    return F.expr(finite_sql(_squared_offset_sql(start_col, end_col)))


def euclidean_distance(start_cols: Sequence[str], end_cols: Sequence[str]) -> Column:
    """Return the distance between two points given as coordinate columns, or null if not finite."""
    sum_squares = " + ".join(
        _squared_offset_sql(*axis) for axis in zip(start_cols, end_cols, strict=True)
    )
    return F.expr(finite_sql(f"sqrt({sum_squares})"))

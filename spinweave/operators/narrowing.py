"""Downcast integer columns to the smallest type that fits their values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from spinweave.functions.numeric import quoted
from spinweave.operators.columns import with_expressions

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class DowncastSpec(NamedTuple):
    column_name: str
    from_type: str
    to_type: str
    min_value: int | None
    max_value: int | None


def choose_downcast_types(df: DataFrame) -> list[DowncastSpec]:
    """Choose a storage type for each numeric column using a single aggregation.

    An integer column gets the smallest type whose bounds lie strictly outside its value range.
    Other numeric columns keep their type, since downcasting would lose precision.
    """
    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    min_max_exprs = [
        f"array(min({quoted(name)}), max({quoted(name)})) AS {quoted(name)}"
        for name, data_type in numeric_types.items()
        if data_type in INTEGER_BITS
    ]
    ranges = df.selectExpr(*min_max_exprs).first().asDict() if min_max_exprs else {}
    specs = []
    for name, data_type in numeric_types.items():
        low, high = ranges.get(name, (None, None))
        safe_types = (
            candidate
            for candidate, bits in INTEGER_BITS.items()
            if low is not None
            and bits < INTEGER_BITS[data_type]
            and -(2 ** (bits - 1)) < low <= high < 2 ** (bits - 1) - 1
        )
        specs.append(
            DowncastSpec(name, data_type, next(safe_types, data_type), low, high)
        )
    return specs


def narrow(df: DataFrame, specs: Sequence[DowncastSpec]) -> DataFrame:
    """Apply the downcasts. Call just before writing, as arithmetic on the result may overflow."""
    casts = {
        s.column_name: f"cast({quoted(s.column_name)} AS {s.to_type})" for s in specs
    }
    return with_expressions(df, casts)

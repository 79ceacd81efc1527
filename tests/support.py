"""Helpers for comparing results."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from spinweave.definitions import load_sql_definitions
from spinweave.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SqlReference:
    """Run the SQL definitions in DuckDB on a folder's tables. Input tables are returned as stored."""

    def __init__(self, folder):
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        self.statements = load_sql_definitions()
        self.run = cache(lambda sql: _frame(self.connection.sql(sql).to_arrow_table()))

    def __call__(self, name):
        return self.run(self.statements.get(name, f"FROM {name}"))


def _frame(table):
    """Convert an Arrow table to a pandas DataFrame with naive UTC timestamps.

    Nullable integers are not cast to float, so large IDs do not lose precision.
    """
    pdf = table.to_pandas(integer_object_nulls=True)
    tz_aware_columns = pdf.select_dtypes("datetimetz")
    return pdf.assign(
        **{name: pdf[name].dt.tz_convert(None) for name in tz_aware_columns}
    )


def to_pandas(df):
    return _frame(df.toArrow())


def warm_cache(cached_func, calls):
    """Populate a function's cache concurrently. Errors surface when a test repeats the failed call."""
    with ThreadPoolExecutor(5) as pool:
        for args in calls:
            pool.submit(cached_func, *args)


def write_table(path, table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert list(actual) == list(expected)
    keys = [name for name in expected if expected[name].dtype.kind != "f"]
    actual, expected = (
        pdf.sort_values(keys, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual[keys], expected[keys], check_exact=True)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-9)


def relative_rmse(predictions, labels):
    """Return the RMSE on the labelled rows, divided by the labels' standard deviation."""
    return np.sqrt(((predictions - labels) ** 2).mean()) / labels.std(ddof=0)


def within_range(predictions, labels):
    return predictions.between(labels.min(), labels.max()).all()


def get_executed_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

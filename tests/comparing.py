"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotcast.sources.inputs import SCHEMAS, table_path


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(str(data_dir), name)}'"
            )
        return pa.table(connection.sql(sql))


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(scalar_fields, key=lambda field: _is_inexact(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(
    name: str, actual: pa.ChunkedArray, wanted: pa.ChunkedArray, slack: float
) -> None:
    assert actual.is_null().equals(wanted.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(wanted)), name
        _assert_column_equal(
            name, pc.list_flatten(actual), pc.list_flatten(wanted), slack
        )
    elif pa.types.is_floating(actual.type):
        arrays = [column.drop_null().to_numpy() for column in (actual, wanted)]
        np.testing.assert_allclose(
            *arrays, rtol=1e-12, atol=slack, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(wanted), f"{name} differs"


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: pa.Table | pd.DataFrame, slack: float = 1e-9
) -> None:
    """Assert that columns and rows match, using ``slack`` as the absolute tolerance for floats."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(schema))
    for name in actual.column_names:
        _assert_column_equal(name, actual[name], expected[name], slack)

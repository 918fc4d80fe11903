"""Compare Spark results with SQL statements run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "raw_station_status",
    "raw_station_info",
    "station_info_history",
    "station_status_feed",
    "station_info_feed",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance as summation order varies."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for column in actual.column_names:
        if pa.types.is_floating(actual[column].type):
            assert (
                actual[column].is_null().equals(expected[column].is_null())
            ), f"nulls differ in {column}"
            np.testing.assert_allclose(
                actual[column], expected[column], rtol=1e-9, atol=1e-9, err_msg=column
            )
        else:
            assert actual[column].equals(expected[column]), _describe_first_difference(
                actual, expected, column
            )


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{column} differs: {actual_row} != {expected_row}"
        for actual_row, expected_row in row_pairs
        if actual_row[column] != expected_row[column]
    )

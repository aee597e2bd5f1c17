"""Helpers for comparing Spark results with each other and with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for field in left.schema:
        left_col = left[field.name]
        right_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert left_col.is_null().equals(right_col.is_null()), field.name
            np.testing.assert_allclose(
                left_col, right_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert left_col.equals(right_col), field.name


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding error cannot change the order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {
            str(index): column
            for index, column in enumerate([*exact_cols, *rounded_cols])
        }
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )

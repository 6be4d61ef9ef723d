"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance; null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = (
        table.select(schema.names).cast(schema).sort_by(sort_keys)
        for table in (actual, expected)
    )
    for name, dtype in zip(schema.names, schema.types, strict=True):
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in different rows"
            rtol = 1e-6 if dtype == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col, strict=True))
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )

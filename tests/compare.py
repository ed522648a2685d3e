"""Helpers for comparing query results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort rows by their non-float columns first, so that rounding errors can't change the order."""
    df = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            df[field.name] = df[field.name].map(
                lambda items: repr(list(items)), na_action="ignore"
            )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return df.sort_values([field.name for field in sort_fields], ignore_index=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Null is distinct from NaN, and floating-point values are compared within a tolerance.
    """
    assert actual.column_names == expected.column_names
    for name in actual.column_names:
        assert (
            pa.types.is_list(actual[name].type)
            or actual[name].type == expected[name].type
        ), name
        assert actual[name].null_count == expected[name].null_count, name
    assert len(actual) == len(expected)
    actual_df = _sort_rows(actual)
    expected_df = _sort_rows(expected)
    for field in actual.schema:
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_df[field.name],
                expected_df[field.name],
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_df[field.name].equals(expected_df[field.name]), actual_df[
                field.name
            ].compare(expected_df[field.name])

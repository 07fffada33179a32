"""Helpers for comparing tables regardless of row order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns and rows. Floats match within the tolerance; nulls match exactly."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def index_rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by key, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_table(table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exclusion_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_cols = [
        f.name
        for f in table.schema
        if not any(check(f.type) for check in exclusion_checks)
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols])


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_nested(actual.type):
        lengths = (pc.list_value_length(column) for column in (actual, expected))
        _assert_same_values(f"lengths of {name}", *lengths, tolerance)
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )

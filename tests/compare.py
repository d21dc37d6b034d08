"""Helpers for comparing tables by column names, types and values, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from wickline.schemas import TABLE_SCHEMAS

# Tolerance overrides for columns that divide by a small difference, which amplifies rounding error on
# either side, and for columns whose values are so small that the default tolerance would hide an error.
_ABSOLUTE_TOLERANCE = {
    **dict.fromkeys(
        [
            "15m_z_price",
            "60m_z_price",
            "plus_di",
            "minus_di",
            "dx",
            "adx",
            "30m_vwap_gap",
        ],
        1e-7,
    ),
    **dict.fromkeys(["15m_chg_std", "60m_chg_std"], 1e-13),
    **dict.fromkeys(["macd", "macd_line", "signal_line", "divergence"], 1e-10),
}


def approx_list(expected: Iterable, tolerance: float = 1e-11) -> list:
    """Return a list that matches numbers within ``tolerance`` and nulls exactly."""
    return [
        None if value is None else pytest.approx(value, rel=tolerance, abs=tolerance)
        for value in expected
    ]


def run_sql(sql: str, tables_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, **tolerances: float
) -> None:
    """Assert that both tables have the same schema and rows. Doubles match within a tolerance; nulls must match exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_columns_equal(
            name, actual[name], expected[name], _ABSOLUTE_TOLERANCE | tolerances
        )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the exact-valued columns first, so that floating-point rounding cannot change the order."""
    sort_keys = {}
    for field in sorted(
        table.schema,
        key=lambda f: (pa.types.is_list(f.type), pa.types.is_floating(f.type)),
    ):
        values = table[field.name]
        if pa.types.is_list(field.type):
            values = pa.array(map(str, values.to_pylist()), pa.string())
        sort_keys[field.name] = values
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_columns_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerances: Mapping
) -> None:
    np.testing.assert_array_equal(
        actual.is_null().to_numpy(), expected.is_null().to_numpy(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    if pa.types.is_floating(actual.type):
        atol = tolerances.get(name, 1e-9)
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), name
        )

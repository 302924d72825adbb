"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.sources.datasets import SCHEMAS


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables of a dataset."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            location = Path(data_dir) / f"{name}.parquet"
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_for_comparison(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(expected_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(expected_col.type):
            matches &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                tolerance,
                tolerance,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not matches.all():
            row_index = int(np.argmin(matches))
            mismatch = f"{actual.slice(row_index, 1).to_pylist()}, expected {expected.slice(row_index, 1).to_pylist()}"
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} of {len(matches)} values, first in {mismatch}"
            )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float scalar columns, then by the rounded floats, so floating-point error does not reorder rows."""
    exact_columns = {
        f.name: table[f.name]
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    }
    rounded_columns = {
        f.name: pc.round(table[f.name], 7).cast(pa.float32(), safe=False)
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )

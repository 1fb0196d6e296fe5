"""Assertion helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "source_catalog",
    "campaign_raw",
    "shopping_raw",
    "campaign_raw_json",
    "shopping_raw_json",
    "exchange_rates",
    "timezone_offsets",
    "shopping_json_repairs",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` has the same columns, types and rows as the result of `sql`, ignoring row order."""
    assert_same_rows(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables match in any row order, with a float tolerance for differences in summation order."""
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            row = next(
                index
                for index, pair in enumerate(zip(left, right))
                if pair[0].as_py() != pair[1].as_py()
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Normalize timestamps to naive UTC, then sort by non-float columns followed by float columns."""
    normalized_cols = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    exact_cols = [
        column for column in normalized_cols if not pa.types.is_floating(column.type)
    ]
    float32_cols = [
        column.cast(pa.float32(), safe=False)
        for column in normalized_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_cols + float32_cols)
        }
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(normalized_cols, names=table.column_names).take(indices)

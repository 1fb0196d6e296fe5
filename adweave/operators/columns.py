"""Transformations that rename, fill, add or drop columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from adweave.reports import Report
from adweave.settings import Run


def with_loader_columns(raw_df: DataFrame, report: Report) -> DataFrame:
    """Rename the report's raw loader columns to the standard `_loader_*` names."""
    return raw_df.withColumnsRenamed(
        {raw_name: column for column, raw_name in report.raw_loader_columns.items()}
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, int | str]) -> DataFrame:
    """Fill nulls in the given columns with their default values."""
    return df.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add audit columns with the timestamp and id of the current run."""
    return df.withColumns({"_last_updated": lit(run.time), "_run_id": lit(run.id)})


def drop_columns_strict(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the given columns. Unlike `DataFrame.drop`, raise `ValueError` if any of them does not exist."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"Cannot leave out {missing_cols}: the columns are {df.columns}."
        )
    return df.drop(*columns)

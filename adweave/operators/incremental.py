"""Filters that select the raw rows for an incremental run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adweave.functions.datetimes import MILLIS_PER_DAY, utc_timestamp_ntz
from adweave.functions.numbers import zero_if_null
from adweave.reports import LANDED_AT, RUNTIME


def lookback_cutoff(lookback_days: int) -> Column:
    """Build an aggregate for the latest runtime minus the lookback, in epoch milliseconds, defaulting to 0."""
    return zero_if_null(F.max(RUNTIME) - lookback_days * MILLIS_PER_DAY)


def find_cutoff(target_df: DataFrame, lookback_days: int) -> int:
    """Return the runtime cutoff for an incremental refresh of `target_df`.

    The cutoff is collected as a plain integer so that a filter on it is pushed down to the file scan.
    """
    return target_df.agg(lookback_cutoff(lookback_days)).first()[0]


def loaded_since(raw_df: DataFrame, cutoff: int) -> DataFrame:
    """Return rows fetched at or after `cutoff`, regardless of report date. Rows with a null runtime are excluded."""
    return raw_df.filter(col(RUNTIME) >= cutoff)


def landed_before(as_of: datetime) -> Column:
    """Build a predicate for raw rows that landed in the warehouse before `as_of`."""
    return col(LANDED_AT) < utc_timestamp_ntz(as_of)

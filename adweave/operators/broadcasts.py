"""Broadcast join hints guarded by a size check."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within `BROADCAST_ROWS` and, measured as strings, `BROADCAST_BYTES`.

    A larger DataFrame is returned unchanged and falls back to a shuffle join, where adaptive query
    execution splits skewed partitions.
    """
    return make_broadcaster(df)(df)


def make_broadcaster(largest_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Check the size of `largest_df` once and return a reusable `broadcast_if_small` for DataFrames up to that size."""
    return broadcast if is_broadcastable(largest_df) else lambda df: df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row and byte limits."""
    row_sizes = df.select(octet_length(struct("*").cast("string")).alias("size")).limit(
        BROADCAST_ROWS + 1
    )
    num_rows, total_bytes = row_sizes.agg(count("*"), F.sum("size")).collect()[0]
    return num_rows <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES

"""Null-safe windows and joins on composite keys.

Spark's sorter resolves most comparisons from an eight-byte prefix of the first column. Dates and
resource names barely differ in that prefix, so the key's hash is always prepended to the key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, equal_null, xxhash64


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a key hash column, so that all `window_by_key` windows over the result share one shuffle."""
    return df.withColumn(key_hash_column_name(key), xxhash64(*key))


def key_hash_column_name(key: Sequence[str]) -> str:
    """Return the name of the column that `with_key_hash` adds."""
    return "_hash_of_" + "__".join(key)


def window_by_key(key: Sequence[str], columns: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by `key`, reusing the key hash column if it is in `columns`."""
    return Window.partitionBy(
        (
            key_hash_column_name(key)
            if key_hash_column_name(key) in columns
            else xxhash64(*key)
        ),
        *key,
    )


def join_on(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns and types."""
    right_key = [f"_right_{column}" for column in key]
    cast_columns = [col(column).cast(left.schema[column].dataType) for column in key]
    right = right.withColumns(dict(zip(right_key, cast_columns, strict=True))).drop(
        *key
    )
    condition = [
        xxhash64(*key) == xxhash64(*right_key),
        *map(equal_null, key, right_key),
    ]
    return left.join(right, condition, how).drop(*right_key)

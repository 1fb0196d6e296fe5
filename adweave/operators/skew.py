"""Data skew handling that keeps a hot key's rows from ending up in a single task.

A key is hot if a sample indicates that it has thousands of rows and more than a quarter of the expected
rows per shuffle task. This bounds the number of hot keys, so one row per key can be broadcast and their
rows need no shuffle. The sample only selects a key's execution strategy and does not affect results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, when, xxhash64

from adweave.operators.keys import (
    join_on,
    key_hash_column_name,
    window_by_key,
    with_key_hash,
)

SAMPLE_FRACTION = 0.002
MIN_SAMPLED_ROWS = 10
HOT_KEYS_PER_TASK = 4
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class KeyProfile:
    """Hot keys and partitioning strategy, as estimated by `profile_keys`.

    Attributes:
        key: The key columns.
        is_hot: A predicate matching the hot keys, or None if there are none.
        route: The partitioning hash, shared by all keys in a group unless the group is hot.
        tasks: The estimated number of tasks, at `ROWS_PER_TASK` rows each.
    """

    key: Sequence[str]
    is_hot: Column | None
    route: Column
    tasks: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Prepare `rows` for `window_by_key` by adding the key hash column and repartitioning if needed.

        By default, Spark finds top-ranked rows by sorting each input split before the shuffle, and a Parquet
        split can decompress to gigabytes. Inputs that need several tasks are therefore shuffled first and sorted
        in fixed-size partitions. A group's rows repeat the same names, so they compress well when colocated.
        """
        if self.tasks <= 1:
            return with_key_hash(rows, self.key)
        num_partitions = max(
            self.tasks, rows.sparkSession.sparkContext.defaultParallelism
        )
        hash_column = key_hash_column_name(self.key)
        return rows.withColumn(hash_column, self.route).repartition(
            num_partitions, hash_column
        )


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample `rows` for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], sample: DataFrame | None = None
) -> Column | None:
    """Return a predicate on the key columns that matches the hot keys of `rows`, or None if there are none.

    If `rows` is expensive to compute, derive `sample` from `sample_rows` applied to its input.
    """
    return profile_keys(sample_rows(rows) if sample is None else sample, key).is_hot


def profile_keys(
    sample: DataFrame, key: Sequence[str], group: Sequence[str] = ()
) -> KeyProfile:
    """Estimate the row count, hot keys and hot key groups from the output of `sample_rows`.

    Keys belong to the same group if they match on the key columns listed in `group`.
    """
    key_hash = xxhash64(*key)
    group_hash = xxhash64(*([column for column in key if column in group] or key))
    max_hot_keys = HOT_KEYS_PER_TASK * int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashes = sample.select(group_hash.alias("group_hash"), key_hash.alias("key_hash"))
    counts = (
        hashes.rollup("group_hash", "key_hash")
        .count()
        .filter(col("count") >= MIN_SAMPLED_ROWS)
    )
    top_counts = counts.orderBy(desc("count")).take(2 * max_hot_keys + 1)
    sample_size = top_counts[0]["count"] if top_counts else 0
    hot_counts = [
        row
        for row in top_counts
        if row.group_hash is not None and row["count"] * max_hot_keys > sample_size
    ]
    hot_keys = [row.key_hash for row in hot_counts if row.key_hash is not None]
    hot_groups = [row.group_hash for row in hot_counts if row.key_hash is None]
    partition_hash = (
        when(group_hash.isin(hot_groups), key_hash).otherwise(group_hash)
        if hot_groups
        else group_hash
    )
    num_tasks = math.ceil(sample_size / SAMPLE_FRACTION / ROWS_PER_TASK)
    return KeyProfile(
        key, key_hash.isin(hot_keys) if hot_keys else None, partition_hash, num_tasks
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named per-key `aggregates` to each row, as a skew-aware equivalent of a window aggregation.

    `rows` is scanned more than once, so it should be read directly from storage.
    """
    window_columns = {
        name: aggregate.over(window_by_key(key))
        for name, aggregate in aggregates.items()
    }
    is_hot = find_hot_keys(rows, key)
    if is_hot is None:
        return rows.withColumns(window_columns)
    hot_aggregates = (
        rows.filter(is_hot)
        .groupBy(*key)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_columns)
        .unionByName(join_on(rows, broadcast(hot_aggregates), key))
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a `lookup` of any size using `join_on`, with a broadcast join for hot keys.

    `lookup` must have at most one row per key and the same key types as `rows`.
    """
    is_hot = find_hot_keys(rows, key)
    if is_hot is None:
        return join_on(rows, lookup, key, how)
    hot_df = join_on(rows.filter(is_hot), broadcast(lookup.filter(is_hot)), key, how)
    return join_on(rows.filter(~is_hot), lookup, key, how).unionByName(hot_df)

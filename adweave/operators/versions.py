"""Ranking and deduplication of rows that the loader fetched more than once.

All key comparisons are null-safe, and null always sorts as the lowest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc_nulls_last,
    row_number,
)

from adweave.operators.broadcasts import broadcast_if_small
from adweave.operators.keys import join_on, key_hash_column_name, window_by_key
from adweave.operators.skew import find_hot_keys, profile_keys, sample_rows
from adweave.reports import (
    AUDIT_COLUMNS,
    BATCH_ID,
    CONVERTED_COLUMNS,
    LOCAL_LOADED_AT,
    OFFSET_MINUTES,
    OWNER_IDS,
    RUNTIME,
)
from adweave.storage import materialize

_RANK = "_rank"


def keep_latest_versions(
    df: DataFrame,
    key: Sequence[str],
    *,
    sample: DataFrame | None = None,
    narrow: DataFrame | None = None
) -> DataFrame:
    """Keep all rows with the latest runtime for their key, including ties and exact duplicates.

    Because ties are kept, a hot key cannot be reduced map-side. Hot keys avoid the shuffle through a
    broadcast semi join on their latest runtimes. `sample` is passed to `profile_keys`, and `narrow`
    may provide the same keys and runtimes as `df` in a form that is cheaper to read.
    """
    profile = profile_keys(
        sample_rows(df) if sample is None else sample, key, OWNER_IDS
    )
    is_hot = profile.is_hot
    partitioned_df = profile.deal(df if is_hot is None else df.filter(~is_hot))
    latest_df = _filter_top_rank(
        partitioned_df, _version_rank(key, partitioned_df.columns)
    ).drop(key_hash_column_name(key))
    if is_hot is None:
        return latest_df
    max_runtimes = (
        (df if narrow is None else narrow)
        .filter(is_hot)
        .groupBy(*key)
        .agg(F.max(RUNTIME).alias(RUNTIME))
    )
    return latest_df.unionByName(
        join_on(df, broadcast(max_runtimes), [*key, RUNTIME], "semi")
    )


def with_version_rank(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `version_rank`, the dense rank of each row's runtime within its key, where 1 is the latest.

    For hot keys, only the distinct runtimes (one per load) are ranked and then joined back.
    """
    rank = {"version_rank": _version_rank(key)}
    is_hot = find_hot_keys(df, key)
    if is_hot is None:
        return df.withColumns(rank)
    ranked_runtimes = materialize(
        df.filter(is_hot).select(*key, RUNTIME).distinct().withColumns(rank)
    )
    hot_df = join_on(
        df.filter(is_hot), broadcast_if_small(ranked_runtimes), [*key, RUNTIME]
    )
    return df.filter(~is_hot).withColumns(rank).unionByName(hot_df)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep exactly one complete row per key: the first according to `build_dedup_order`.

    The result depends only on the values, so duplicating, reordering or splitting the input does not
    change it. Each task emits one row per key before the shuffle, regardless of skew.
    """
    return _filter_top_rank(
        df,
        row_number().over(
            window_by_key(key, df.columns).orderBy(*build_dedup_order(df.columns, key))
        ),
    )


def deduplicate_versions(
    df: DataFrame, key: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Apply `deduplicate_by_key` to a full load history, in tasks of bounded size.

    The result includes the key hash column. Only hot keys are deduplicated before the shuffle.
    `sample` is passed to `profile_keys`.
    """
    profile = profile_keys(sample, key, OWNER_IDS)
    if profile.tasks > 1 and profile.is_hot is not None:
        df = df.filter(~profile.is_hot).unionByName(
            deduplicate_by_key(df.filter(profile.is_hot), key)
        )
    return deduplicate_by_key(profile.deal(df), key)


def build_dedup_order(columns: Sequence[str], key: Sequence[str]) -> list[Column]:
    """Build the descending sort order for deduplication: runtime, batch id, then the other columns by name.

    Audit and converted columns are ignored. The source's time zone offset is the final tiebreaker.
    """
    leading = (RUNTIME, BATCH_ID)
    ignored = {
        *leading,
        *AUDIT_COLUMNS,
        *CONVERTED_COLUMNS,
        LOCAL_LOADED_AT,
        key_hash_column_name(key),
    }
    tiebreakers = sorted(
        set(columns) - ignored, key=lambda column: (column == OFFSET_MINUTES, column)
    )
    return [
        desc_nulls_last(column)
        for column in (*leading, *tiebreakers)
        if column not in key
    ]


def _filter_top_rank(df: DataFrame, rank: Column) -> DataFrame:
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)


def _version_rank(key: Sequence[str], columns: Sequence[str] = ()) -> Column:
    return dense_rank().over(
        window_by_key(key, columns).orderBy(desc_nulls_last(RUNTIME))
    )

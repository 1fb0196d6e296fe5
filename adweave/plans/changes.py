"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from adweave.functions.numbers import zero_if_null
from adweave.operators.keys import join_on
from adweave.reports import AUDIT_COLUMNS, METRICS, RUNTIME


def get_changed_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys in `after_df` that are new or differ in `columns`, with the values as structs `old` and `new`.

    `old` is null for a new key. Comparisons are null-safe, and NaN equals NaN.
    """
    old_df = before_df.select(*key, struct(*columns).alias("old"))
    new_df = after_df.select(*key, struct(*columns).alias("new"))
    # Force a sort-merge join, since both sides are full tables. Spark would otherwise broadcast
    # one that is small on disk, regardless of its uncompressed size.
    return join_on(new_df, old_df.hint("merge"), key, "left").filter(
        ~col("new").eqNullSafe(col("old"))
    )


def compute_metric_changes(
    target_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the change feed for upserting `incoming_df` into `target_df`: metric deltas per 'insert' or 'update'.

    Adding the deltas to the old table's totals gives the new table's totals.
    """
    change_type = when(col("old").isNull(), "insert").otherwise("update")
    deltas = [
        (zero_if_null(f"new.{metric}") - zero_if_null(f"old.{metric}")).alias(
            f"{metric}_delta"
        )
        for metric in METRICS
    ]
    return get_changed_rows(target_df, incoming_df, key, METRICS).select(
        *key, change_type.alias("change"), *deltas
    )


def detect_rebuild_drift(
    incremental_df: DataFrame, rebuilt_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that a full rebuild 'added' or 'changed' relative to the incrementally maintained table."""
    compared_columns = [
        column for column in rebuilt_df.columns if column not in (*key, *AUDIT_COLUMNS)
    ]
    output_columns = {
        "runtime": RUNTIME,
        "clicks": "clicks",
        "cost_micros": "cost_micros",
    }
    return get_changed_rows(incremental_df, rebuilt_df, key, compared_columns).select(
        *key,
        when(col("old").isNull(), "added").otherwise("changed").alias("change"),
        *(
            col(f"{side}.{output_columns[name]}").alias(f"{side}_{name}")
            for name in output_columns
            for side in ("old", "new")
        ),
    )

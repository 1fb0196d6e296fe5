"""Checks for duplicate keys and double-counted spend in unified tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from adweave.functions.numbers import zero_if_null, total
from adweave.operators.rates import RATE, RATE_CODE
from adweave.operators.skew import with_group_aggregates
from adweave.plans.current import CAMPAIGN_DAY
from adweave.reports import METRICS, RUNTIME
from adweave.storage import materialize


def find_duplicate_keys(report_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts of distinct runtimes, exchange rates and metric sets.

    Distinct counts are expensive, so they are computed only for the few duplicated keys.
    """
    conflict_columns = {
        "runtime_count": [RUNTIME],
        "rate_count": [RATE_CODE, RATE],
        "metric_count": list(METRICS),
    }
    projected = materialize(
        report_df.select(*key_columns, RUNTIME, RATE_CODE, RATE, *METRICS)
    )
    duplicates = with_group_aggregates(
        projected, key_columns, {"row_count": count("*")}
    ).filter(col("row_count") > 1)
    # Wrap the columns in a struct, which is never null, so that null counts as a distinct value.
    distinct_counts = [
        count_distinct(struct(*columns)).alias(name)
        for name, columns in conflict_columns.items()
    ]
    return duplicates.groupBy(*key_columns, "row_count").agg(*distinct_counts)


def find_double_counted_spend(report_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return campaign days that appear under multiple names in `report_df`, with the excess cost."""
    attributable = report_df.filter(col("date").isNotNull() & (col("campaign_id") != 0))
    daily_totals = attributable.groupBy(*CAMPAIGN_DAY).agg(
        count_distinct("campaign_name").alias("name_count"),
        total("cost_micros").alias("reported_cost_micros"),
    )
    renamed = daily_totals.filter(col("name_count") > 1).join(
        current_df, list(CAMPAIGN_DAY)
    )
    return renamed.select(
        *CAMPAIGN_DAY,
        "name_count",
        col("campaign_name").alias("current_name"),
        "reported_cost_micros",
        zero_if_null("cost_micros").alias("current_cost_micros"),
        (col("reported_cost_micros") - zero_if_null("cost_micros")).alias(
            "excess_cost_micros"
        ),
    )

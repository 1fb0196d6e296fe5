"""Track changes in daily metrics between the first and latest fetch.

The input has one row per campaign, date and runtime, so each campaign-day window partition contains
one row per load, even if a load was delivered more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lag,
    struct,
    try_divide,
    unix_date,
)

from adweave.functions.datetimes import epoch_day
from adweave.operators.keys import window_by_key
from adweave.plans.current import CAMPAIGN_DAY
from adweave.reports import METRICS, RUNTIME


def find_restatements(versions_df: DataFrame) -> DataFrame:
    """Return the metric deltas for each version whose metrics differ from the previous version."""
    version_window = window_by_key(CAMPAIGN_DAY).orderBy(RUNTIME)
    lagged_df = versions_df.withColumns(
        {
            "previous": lag(struct(*METRICS)).over(version_window),
            "previous_runtime": lag(RUNTIME).over(version_window),
        }
    )
    restated_df = lagged_df.filter(
        col("previous_runtime").isNotNull()
        & ~struct(*METRICS).eqNullSafe(col("previous"))
    )
    deltas = [
        (col(metric) - col(f"previous.{metric}")).alias(f"{metric}_delta")
        for metric in METRICS
    ]
    return restated_df.select(
        *CAMPAIGN_DAY, col(RUNTIME).alias("runtime"), "previous_runtime", *deltas
    )


def compute_conversion_lag(versions_df: DataFrame) -> DataFrame:
    """Compute the fraction of final conversions reported by earlier fetches, by channel and age in days."""
    latest_first_window = window_by_key(CAMPAIGN_DAY).orderBy(desc(RUNTIME))
    final_conversions = first("conversions").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_df = versions_df.withColumn("final", final_conversions).dropna(
        subset=["conversions", "final"]
    )
    curve_df = superseded_df.groupBy("channel_type", age_days().alias("age_days")).agg(
        count("*").alias("version_count"),
        F.sum("conversions").alias("reported_conversions"),
        F.sum("final").alias("final_conversions"),
    )
    return curve_df.withColumn(
        "completeness", try_divide("reported_conversions", "final_conversions")
    )


def age_days() -> Column:
    """Return the number of UTC calendar days from a version's report date to its fetch date."""
    return (epoch_day(col(RUNTIME)) - unix_date("date")).try_cast("int")

"""Point-in-time snapshots of campaign totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from adweave.functions.datetimes import calendar_day, month_start
from adweave.functions.numbers import totals
from adweave.operators.keys import window_by_key
from adweave.operators.versions import deduplicate_by_key, build_dedup_order
from adweave.plans.current import CAMPAIGN_DAY
from adweave.reports import LANDED_AT


def build_as_of_snapshots(
    fetches_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """For each `as_of` date, return the top-ranked fetch per campaign day that landed before that date.

    A fetch is valid from the first snapshot after it lands until a higher-ranked fetch supersedes it.
    Rows are exploded only after these intervals are computed, so extra snapshots add no sorting.
    """
    as_of_dates = sorted(set(as_of_dates))
    first_seen = sum(
        (calendar_day(col(LANDED_AT)) >= as_of_date).cast("int")
        for as_of_date in as_of_dates
    )
    landed_df = (
        fetches_df.withColumn("first_seen", first_seen)
        .filter(col("first_seen") < len(as_of_dates))
        .drop(LANDED_AT)
    )
    dedup_key = [*CAMPAIGN_DAY, "first_seen"]
    rank_window = window_by_key(CAMPAIGN_DAY).orderBy(
        *build_dedup_order(landed_df.columns, dedup_key)
    )
    superseded_index = F.min("first_seen").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = deduplicate_by_key(landed_df, dedup_key).withColumn(
        "span", coalesce(superseded_index, lit(len(as_of_dates))) - col("first_seen")
    )
    as_of = explode(F.slice(lit(as_of_dates), col("first_seen") + 1, col("span")))
    return (
        intervals_df.filter(col("span") > 0)
        .withColumn("as_of", as_of)
        .drop("first_seen", "span")
    )


def compute_monthly_totals_as_of(
    fetches_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute monthly totals per store as of the start of each date in `as_of_dates`."""
    group_columns = [
        "as_of",
        "brand",
        "store",
        "currency_code",
        month_start("date").alias("month"),
    ]
    aggregations = [
        count("*").alias("row_count"),
        *totals("clicks", "cost_micros", "conversions"),
    ]
    return (
        build_as_of_snapshots(fetches_df, as_of_dates)
        .groupBy(*group_columns)
        .agg(*aggregations)
    )

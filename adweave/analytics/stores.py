"""Campaign performance aggregated by brand and store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    try_divide,
    when,
)

from adweave.currency.daily import CURRENCY_DAY_KEY, get_daily_rates
from adweave.functions.datetimes import month_start
from adweave.functions.numbers import from_micros, totals
from adweave.reports import METRICS


def daily_totals(campaigns: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Count campaigns and sum `metrics` for each day, store and local currency."""
    by_store_day = campaigns.groupBy("date", "brand", "store", "currency_code")
    return by_store_day.agg(count("*").alias("campaign_count"), *totals(*metrics))


def compute_daily_performance(
    campaigns: DataFrame, rates: DataFrame, base: str
) -> DataFrame:
    """Compute each store's daily spend, conversion value, CTR, CPC and ROAS in the `base` currency.

    Amounts with no exchange rate for their date stay in their local currency, in a separate row,
    so that currencies are never mixed.
    """
    local_totals = daily_totals(campaigns).join(
        get_daily_rates(rates, base), CURRENCY_DAY_KEY, "left"
    )
    currency = (
        when(col("rate").isNotNull(), base)
        .otherwise(col("currency_code"))
        .alias("report_currency")
    )
    rate = coalesce("rate", lit(1.0))
    converted = local_totals.groupBy("date", "brand", "store", currency).agg(
        *totals("campaign_count", "impressions", "clicks", "conversions"),
        F.sum(from_micros(col("cost_micros")) / rate).alias("cost"),
        F.sum(col("conversions_value") / rate).alias("conversions_value"),
    )
    ratios = {
        "ctr": ("clicks", "impressions"),
        "cpc": ("cost", "clicks"),
        "roas": ("conversions_value", "cost"),
    }
    return converted.withColumns(
        {name: try_divide(*operands) for name, operands in ratios.items()}
    )


def compute_monthly_rollup(campaigns: DataFrame) -> DataFrame:
    """Roll up totals per month and currency: overall (`depth` 0), by brand (1), store (2) and channel (3).

    Daily rows are pre-aggregated so that only one row per campaign and month is expanded into the
    four grouping sets.
    """
    group_keys = ["month", "currency_code"]
    levels = ["brand", "store", "channel_type"]
    metrics = ("impressions", "clicks", "cost_micros", "conversions_value")
    by_campaign_month = campaigns.withColumn("month", month_start("date")).groupBy(
        *group_keys, *levels, "campaign_id"
    )
    grouping_sets = [[*group_keys, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = len(levels) - sum(grouping(level).cast("int") for level in levels)
    grouped = by_campaign_month.agg(*totals(*metrics)).groupingSets(
        grouping_sets, *group_keys, *levels
    )
    campaign_count = count_distinct("campaign_id").alias("campaign_count")
    rollup = grouped.agg(depth.alias("depth"), campaign_count, *totals(*metrics))
    return rollup.select(*group_keys, "depth", *levels, "campaign_count", *metrics)

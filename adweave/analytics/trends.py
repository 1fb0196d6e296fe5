"""Time series metrics for campaigns and ad groups.

Every window partition has at most one row per day or week, regardless of campaign size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, try_divide, unix_date

from adweave.functions.datetimes import month_start, week_start
from adweave.functions.numbers import from_micros, zero_if_null, totals
from adweave.operators.skew import with_group_aggregates
from adweave.storage import materialize


def compute_rolling_spend(campaigns: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day cost, month-to-date cost and 28-day ROAS per campaign and day."""
    series_keys = ("campaign_id", "currency_code")
    daily_window = Window.partitionBy(*series_keys).orderBy("day")
    mtd_window = Window.partitionBy(*series_keys, month_start("date")).orderBy("day")

    def rolling_sum(column: str, window_days: int) -> Column:
        return zero_if_null(
            F.sum(column).over(daily_window.rangeBetween(1 - window_days, 0))
        )

    sums = campaigns.withColumn("day", unix_date("date")).select(
        "date",
        *series_keys,
        rolling_sum("cost_micros", 7).alias("cost_micros_7d"),
        rolling_sum("cost_micros", 28).alias("cost_micros_28d"),
        zero_if_null(F.sum("cost_micros").over(mtd_window)).alias("cost_micros_mtd"),
        rolling_sum("conversions_value", 28).alias("value_28d"),
    )
    roas = try_divide("value_28d", from_micros(col("cost_micros_28d")))
    return sums.withColumn("roas_28d", roas).drop("value_28d")


def compute_weekly_change(products: DataFrame) -> DataFrame:
    """Compare each ad group's clicks and cost week over week, and compute its share of campaign cost."""
    series_keys = ["campaign_id", "ad_group_id", "currency_code"]
    sums = products.groupBy(*series_keys, week_start("date").alias("week_start")).agg(
        *totals("clicks", "cost_micros")
    )
    previous_week = Window.partitionBy(*series_keys).orderBy("day").rangeBetween(-7, -7)
    lag_cols = {
        f"previous_{column}": F.sum(column).over(previous_week)
        for column in ("clicks", "cost_micros")
    }
    weekly_totals = materialize(
        sums.withColumn("day", unix_date("week_start"))
        .withColumns(lag_cols)
        .drop("day")
    )

    campaign_week_keys = ["campaign_id", "currency_code", "week_start"]
    cost_delta = col("cost_micros") - col("previous_cost_micros")
    return with_group_aggregates(
        weekly_totals, campaign_week_keys, {"campaign_cost": F.sum("cost_micros")}
    ).select(
        *weekly_totals.columns,
        try_divide(cost_delta, "previous_cost_micros").alias("cost_change"),
        try_divide("cost_micros", "campaign_cost").alias("campaign_share"),
    )


def detect_spend_anomalies(
    campaigns: DataFrame, *, min_days: int = 14, threshold: float = 5.0
) -> DataFrame:
    """Find days whose cost is more than `threshold` median absolute deviations (MAD) from the campaign median.

    Medians are used because they are robust to outliers. Campaigns with fewer than `min_days`
    non-null costs, or with a MAD of 0, are skipped.
    """
    campaign_window = Window.partitionBy("campaign_id")
    costs = campaigns.select("date", "campaign_id", "cost_micros").dropna(
        subset="cost_micros"
    )
    stats = {
        "days": count("*").over(campaign_window),
        "median_cost": median("cost_micros").over(campaign_window),
    }
    deviation = col("cost_micros") - col("median_cost")
    eligible = costs.withColumns(stats).filter(col("days") >= min_days).drop("days")
    with_mad = eligible.withColumn(
        "median_deviation", median(F.abs(deviation)).over(campaign_window)
    )
    return with_mad.withColumn(
        "score", try_divide(deviation, "median_deviation")
    ).filter(F.abs("score") > threshold)

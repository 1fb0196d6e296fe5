"""Built-in performance reports over a directory of stacked tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adweave.analytics.sketches import (
    estimate_cpc_quantiles,
    find_heavy_hitters,
    estimate_product_reach,
)
from adweave.analytics.stores import compute_daily_performance, compute_monthly_rollup
from adweave.analytics.trends import (
    compute_rolling_spend,
    detect_spend_anomalies,
    compute_weekly_change,
)
from adweave.plans.current import (
    current_campaigns,
    load_current_products,
    load_products_with_id,
)
from adweave.plans.unify import flatten
from adweave.reports import SHOPPING
from adweave.sources import StackedWarehouse

CLICK_COST_QUANTILES = {"cpc_p50": 0.5, "cpc_p90": 0.9, "cpc_p99": 0.99}


def brand_store_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend, conversion value, CTR, CPC and ROAS per brand and store in USD."""
    warehouse = StackedWarehouse(spark, data_dir)
    return compute_daily_performance(
        current_campaigns(warehouse), warehouse.rates(), "USD"
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly spend by brand, store and channel, with subtotals at each level."""
    return compute_monthly_rollup(current_campaigns(StackedWarehouse(spark, data_dir)))


def campaign_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day spend, month-to-date spend and 28-day ROAS per campaign."""
    return compute_rolling_spend(current_campaigns(StackedWarehouse(spark, data_dir)))


def ad_group_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad group's spend and clicks week over week, and compute its share of campaign spend."""
    return compute_weekly_change(
        load_current_products(StackedWarehouse(spark, data_dir))
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a campaign's spend is an outlier relative to its median."""
    return detect_spend_anomalies(current_campaigns(StackedWarehouse(spark, data_dir)))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and rolling 28-day count of distinct products with impressions per brand."""
    return estimate_product_reach(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def approx_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 cost per click for each store and month."""
    return estimate_cpc_quantiles(
        load_current_products(StackedWarehouse(spark, data_dir)), CLICK_COST_QUANTILES
    )


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that account for at least 1% of raw product rows, and thus of ingestion and storage cost."""
    id_report = SHOPPING.narrowed(["campaign_id"])
    records = flatten(StackedWarehouse(spark, data_dir).stack(id_report), id_report)
    return find_heavy_hitters(records.filter(col("campaign_id") != 0), "campaign_id")

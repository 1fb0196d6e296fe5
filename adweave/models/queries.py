"""Predefined model queries over a directory of stacked tables.

Each predictive model is trained on the days before its start date and returns predictions alongside
actuals from that date onwards.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adweave.models.demand import demand_index
from adweave.models.forecast import forecast_spend
from adweave.models.nowcast import nowcast_conversions
from adweave.models.propensity import predict_conversion_propensity
from adweave.models.response import optimize_budgets, fit_response_curves
from adweave.models.segments import segment_products
from adweave.plans.current import (
    load_campaign_versions,
    current_campaigns,
    load_products_with_id,
)
from adweave.sources import StackedWarehouse

FORECAST_START = date(2024, 4, 17)
NOWCAST_START = date(2024, 3, 15)
PROPENSITY_START = date(2024, 4, 1)


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's response curve of daily clicks to daily spend."""
    return fit_response_curves(current_campaigns(StackedWarehouse(spark, data_dir)))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each store's daily budget across its campaigns to maximise expected clicks."""
    return optimize_budgets(spend_response_curves(spark, data_dir))


def daily_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's daily demand, controlling for campaigns starting and stopping."""
    return demand_index(current_campaigns(StackedWarehouse(spark, data_dir)))


def campaign_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active campaign's daily spend over a two-week horizon."""
    return forecast_spend(
        current_campaigns(StackedWarehouse(spark, data_dir)), FORECAST_START
    )


def conversion_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day's final conversions from its first fetch."""
    return nowcast_conversions(
        load_campaign_versions(StackedWarehouse(spark, data_dir)), NOWCAST_START
    )


def product_conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product's daily clicks lead to a conversion."""
    return predict_conversion_propensity(
        load_products_with_id(StackedWarehouse(spark, data_dir)), PROPENSITY_START
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by impressions, clicks and conversions, as a basis for bidding tiers."""
    return segment_products(load_products_with_id(StackedWarehouse(spark, data_dir)))

"""Built-in currency queries over a directory of stacked tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adweave.currency.chains import convert_daily_spend
from adweave.currency.daily import (
    compute_constant_currency_spend,
    coverage,
    with_last_known_rate,
)
from adweave.functions.numbers import from_micros
from adweave.plans.current import current_campaigns
from adweave.sources import StackedWarehouse


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rate for each date and currency is missing, unusable or ambiguous, and the affected spend."""
    warehouse = StackedWarehouse(spark, data_dir)
    return coverage(current_campaigns(warehouse), warehouse.rates(), "USD")


def rate_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert campaign spend to USD, forward-filling rates over weekends and outages."""
    warehouse = StackedWarehouse(spark, data_dir)
    return with_last_known_rate(
        current_campaigns(warehouse), warehouse.rates(), "USD"
    ).select(
        *(
            "date",
            "campaign_id",
            "brand",
            "store",
            "currency_code",
            "rate_date",
            "rate",
            "cost_micros",
        ),
        (from_micros(col("cost_micros")) / col("rate")).alias("cost_usd"),
        (col("conversions_value") / col("rate")).alias("value_usd"),
    )


def constant_currency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend in USD at actual and prior-month rates to isolate exchange rate effects."""
    warehouse = StackedWarehouse(spark, data_dir)
    monthly_spend = compute_constant_currency_spend(
        current_campaigns(warehouse), warehouse.rates(), "USD"
    )
    return monthly_spend.withColumnsRenamed(
        {"cost": "cost_usd", "constant_cost": "constant_cost_usd"}
    )


def rate_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily spend to EUR, triangulating rates where there is no direct quote."""
    warehouse = StackedWarehouse(spark, data_dir)
    return convert_daily_spend(
        current_campaigns(warehouse), warehouse.rates(), "EUR"
    ).withColumnRenamed("cost", "cost_eur")

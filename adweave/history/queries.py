"""Predefined queries on the campaign load history in a directory of stacked tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adweave.history.names import build_name_history
from adweave.history.restatements import compute_conversion_lag, find_restatements
from adweave.history.snapshots import compute_monthly_totals_as_of
from adweave.plans.current import (
    CAMPAIGN_INPUT,
    campaign_fetches,
    load_campaign_versions,
    flat_rows,
)
from adweave.reports import CAMPAIGN, LANDED_AT
from adweave.sources import StackedWarehouse

MONTH_CLOSE_DATES = tuple(date(2024, month, 1) for month in range(2, 6))


def metric_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all restatements of daily campaign metrics between consecutive fetches."""
    return find_restatements(load_campaign_versions(StackedWarehouse(spark, data_dir)))


def conversion_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion completeness by channel and days since the report date."""
    return compute_conversion_lag(
        load_campaign_versions(StackedWarehouse(spark, data_dir))
    )


def campaign_as_of_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals as of each month-end close, to explain changes in reported metrics."""
    fetches_df = campaign_fetches(
        flat_rows(StackedWarehouse(spark, data_dir), CAMPAIGN_INPUT), LANDED_AT
    )
    return compute_monthly_totals_as_of(fetches_df, MONTH_CLOSE_DATES)


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's names with their validity intervals."""
    name_report = CAMPAIGN.narrowed(["campaign_id", "campaign_name"])
    return build_name_history(flat_rows(StackedWarehouse(spark, data_dir), name_report))

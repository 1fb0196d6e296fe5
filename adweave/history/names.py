"""Campaign name history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from adweave.reports import RUNTIME


def build_name_history(campaigns_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive loads with the same campaign name, with its validity interval.

    If a load has several names for a campaign, the maximum is used. Rows are deduplicated to one per
    campaign and load before the window sort.
    """
    valid_df = campaigns_df.filter(col("campaign_id") != 0).dropna(
        subset=["campaign_name", RUNTIME]
    )
    loads_df = valid_df.groupBy("campaign_id", RUNTIME).agg(
        F.max("campaign_name").alias("campaign_name")
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(RUNTIME)
    lagged_df = loads_df.withColumn(
        "previous_name", lag("campaign_name").over(campaign_window)
    )
    return lagged_df.filter(
        ~col("campaign_name").eqNullSafe(col("previous_name"))
    ).select(
        "campaign_id",
        row_number().over(campaign_window).alias("name_version"),
        "campaign_name",
        col(RUNTIME).alias("valid_from"),
        lead(RUNTIME).over(campaign_window).alias("valid_to"),
    )

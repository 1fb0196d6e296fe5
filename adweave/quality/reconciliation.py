"""Reconciliation checks between tables whose totals should match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, when

from adweave.functions.numbers import zero_if_null, total
from adweave.operators.broadcasts import broadcast_if_small
from adweave.plans.current import CAMPAIGN_DAY
from adweave.storage import materialize

STORE_KEY = ["brand", "store"]
PRODUCT_CHANNELS = ("SHOPPING", "PERFORMANCE_MAX")


def filter_by_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows whose brand and store appear in `stores`."""
    return df.join(broadcast_if_small(stores.select(*STORE_KEY)), STORE_KEY, "semi")


def compare_encodings(typed_df: DataFrame, json_df: DataFrame) -> DataFrame:
    """Compare row counts, clicks and impressions per campaign day between the typed and JSON campaign reports.

    Only stores present in both reports are included. Typed IDs are compared as strings, with 0 mapped to ''.
    """
    key_columns = [*STORE_KEY, *CAMPAIGN_DAY]
    sides = ("typed", "json")
    metrics = {
        "rows": lit(1),
        "clicks": col("clicks"),
        "impressions": col("impressions"),
    }

    def tag_side(report_df: DataFrame, side: str) -> DataFrame:
        return report_df.select(
            *key_columns, "clicks", "impressions", lit(side).alias("side")
        )

    def build_metric_array(side: str) -> Column:
        return array(*(f"{side}_{name}" for name in metrics))

    id_as_string = when(
        col("campaign_id") != 0, col("campaign_id").cast("string")
    ).otherwise("")
    combined = tag_side(
        typed_df.withColumn("campaign_id", id_as_string), "typed"
    ).unionByName(tag_side(json_df, "json"))
    sums = {
        f"{side}_{name}": total(when(col("side") == side, metrics[name]))
        for name in metrics
        for side in sides
    }
    daily_totals = materialize(
        combined.groupBy(*key_columns).agg(
            *(column.alias(name) for name, column in sums.items())
        )
    )

    store_coverage = daily_totals.groupBy(*STORE_KEY).agg(
        least(F.max("typed_rows"), F.max("json_rows")).alias("on_both_sides")
    )
    status = (
        when(col("json_rows") == 0, "typed_only")
        .when(col("typed_rows") == 0, "json_only")
        .when(build_metric_array("typed") == build_metric_array("json"), "equal")
        .otherwise("different")
    )
    return filter_by_stores(
        daily_totals, store_coverage.filter(col("on_both_sides") > 0)
    ).select(*key_columns, status.alias("status"), *sums)


def compare_with_products(campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product campaign's daily clicks and cost with the sums of its product rows."""
    campaign_totals = campaigns.select(
        *CAMPAIGN_DAY,
        "channel_type",
        zero_if_null("clicks").alias("campaign_clicks"),
        zero_if_null("cost_micros").alias("campaign_cost_micros"),
    )
    product_totals = products.groupBy(*CAMPAIGN_DAY).agg(
        total("clicks").alias("product_clicks"),
        total("cost_micros").alias("product_cost_micros"),
    )
    totals_match = array("campaign_clicks", "campaign_cost_micros") == array(
        "product_clicks", "product_cost_micros"
    )
    status = (
        when(col("product_clicks").isNull(), "campaign_only")
        .when(col("campaign_clicks").isNull(), "products_only")
        .when(totals_match, "equal")
        .otherwise("different")
    )
    joined = campaign_totals.join(product_totals, list(CAMPAIGN_DAY), "full")
    return joined.filter(
        col("product_clicks").isNotNull() | col("channel_type").isin(*PRODUCT_CHANNELS)
    ).select(
        *CAMPAIGN_DAY,
        status.alias("status"),
        "campaign_clicks",
        "product_clicks",
        "campaign_cost_micros",
        "product_cost_micros",
        (
            zero_if_null("campaign_cost_micros") - zero_if_null("product_cost_micros")
        ).alias("unassigned_cost_micros"),
    )

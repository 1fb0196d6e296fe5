"""Assortment analysis: which products are advertised in which stores, and for how long."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    lit,
    nullif,
    size,
    struct,
    when,
)

from adweave.functions.datetimes import week_start
from adweave.functions.numbers import totals
from adweave.operators.broadcasts import broadcast_if_small
from adweave.storage import materialize

LISTING_KEY = ["brand", "store", "product_item_id"]


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return one row per store and product, with its latest title and advertised date range.

    Dates are pre-aggregated into one set per campaign and title, so the distinct counts process a few
    rows per product instead of every daily row.
    """
    title = nullif("product_title", lit("")).alias("title")
    date_sets = materialize(
        products.groupBy(*LISTING_KEY, "campaign_id", title).agg(
            collect_set("date").alias("days")
        )
    )
    active_dates = (
        date_sets.withColumn("date", explode("days"))
        .groupBy(*LISTING_KEY)
        .agg(collect_set("date").alias("days"))
    )
    dated_title = when(col("title").isNotNull(), struct(array_max("days"), "title"))
    attributes = date_sets.groupBy(*LISTING_KEY).agg(
        F.max(dated_title)["title"].alias("current_title"),
        count_distinct("campaign_id").alias("campaign_count"),
        count_distinct("title").alias("title_count"),
    )
    return attributes.join(active_dates, LISTING_KEY).select(
        *LISTING_KEY,
        "current_title",
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
        size("days").cast("long").alias("active_days"),
        "campaign_count",
        "title_count",
    )


def find_missing_listings(products: DataFrame) -> DataFrame:
    """For each product with conversions in any store, find the brand's stores that do not advertise it.

    The collected store sets are bounded: a brand has no more stores than source tables.
    """
    positive_conversions = F.sum(
        when(col("conversions") > 0, col("conversions"))
    ).alias("conversions")
    listings = materialize(products.groupBy(*LISTING_KEY).agg(positive_conversions))
    brand_stores = listings.groupBy("brand").agg(
        collect_set("store").alias("all_stores")
    )
    by_product = listings.groupBy("brand", "product_item_id").agg(
        collect_set("store").alias("stores"),
        count("conversions").alias("converting_stores"),
        F.sum("conversions").alias("conversions_elsewhere"),
    )
    converting = by_product.filter(col("converting_stores") > 0).join(
        broadcast_if_small(brand_stores), "brand"
    )
    missing_store = explode(array_except("all_stores", "stores")).alias("store")
    return converting.select(
        "brand",
        "product_item_id",
        missing_store,
        "converting_stores",
        "conversions_elsewhere",
    )


def compute_launch_cohorts(products: DataFrame) -> DataFrame:
    """Compute weekly retention, clicks and conversions for product cohorts, by week of first impression."""
    active_products = products.filter(col("impressions") > 0).withColumn(
        "week", week_start("date")
    )
    weekly = active_products.groupBy("brand", "product_item_id", "week").agg(
        *totals("clicks", "conversions")
    )
    with_cohort = weekly.withColumn(
        "cohort_week",
        F.min("week").over(Window.partitionBy("product_item_id", "brand")),
    )
    weeks_since_launch = (
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = with_cohort.groupBy("brand", "cohort_week", weeks_since_launch).agg(
        count("*").alias("active_products"), *totals("clicks", "conversions")
    )
    cohort_size = first("active_products").over(
        Window.partitionBy("brand", "cohort_week").orderBy("weeks_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).select(
        *("brand", "cohort_week", "weeks_since", "cohort_size", "active_products"),
        (col("active_products") / col("cohort_size")).alias("retention"),
        *("clicks", "conversions"),
    )

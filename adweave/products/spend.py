"""Product ad spend analysis: top products, spend concentration and wasted spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from adweave.functions.datetimes import month_start
from adweave.functions.numbers import total, totals
from adweave.operators.keys import window_by_key
from adweave.operators.running_totals import with_running_total

ACCOUNT_KEY = ["brand", "store", "currency_code"]
PRODUCT_KEY = [*ACCOUNT_KEY, "product_item_id"]


def get_top_products(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by conversion value per store, currency and month.

    Values are summed as integer cents, so summation order cannot affect the ranking. Each task
    shuffles only its local top N rows per group.
    """
    value_cents = F.round(col("conversions_value") * 100).cast("long")
    monthly = products.groupBy(*PRODUCT_KEY, month_start("date").alias("month")).agg(
        total(value_cents).alias("value_cents"), *totals("clicks", "cost_micros")
    )
    rank_window = Window.partitionBy(*ACCOUNT_KEY, "month").orderBy(
        desc("value_cents"), "product_item_id"
    )
    top_ranked = monthly.withColumn(
        "product_rank", row_number().over(rank_window)
    ).filter(col("product_rank") <= top_n)
    return top_ranked.select(
        *ACCOUNT_KEY,
        "month",
        "product_rank",
        "product_item_id",
        "value_cents",
        "clicks",
        "cost_micros",
    )


def compute_spend_concentration(products: DataFrame) -> DataFrame:
    """Rank products with positive spend per store and currency, with their individual and cumulative spend shares."""
    costs = (
        products.groupBy(*PRODUCT_KEY)
        .agg(*totals("cost_micros"))
        .filter(col("cost_micros") > 0)
    )
    ranked = with_running_total(
        costs, ACCOUNT_KEY, [desc("cost_micros"), asc("product_item_id")], "cost_micros"
    )
    return ranked.select(
        *costs.columns,
        col("position").alias("spend_rank"),
        (col("cost_micros") / col("group_total")).alias("spend_share"),
        (col("running_total") / col("group_total")).alias("cumulative_share"),
    )


def find_wasted_spend(products: DataFrame) -> DataFrame:
    """Find products that have incurred spend since their last conversion, or without ever converting."""
    daily = products.groupBy(*PRODUCT_KEY, "date").agg(
        bool_or(col("conversions") > 0).alias("converted"),
        *totals("clicks", "cost_micros"),
    )
    last_conversion = F.max(when(col("converted"), col("date"))).over(
        window_by_key(PRODUCT_KEY)
    )
    with_last_conversion = daily.withColumn("last_conversion_date", last_conversion)
    idle_days = with_last_conversion.filter(
        coalesce(col("date") > col("last_conversion_date"), lit(True))
    )
    idle_totals = idle_days.groupBy(*PRODUCT_KEY, "last_conversion_date").agg(
        count("*").alias("idle_days"),
        F.sum("clicks").alias("idle_clicks"),
        F.sum("cost_micros").alias("idle_cost_micros"),
    )
    return idle_totals.filter(col("idle_cost_micros") > 0)

"""Approximate aggregations using fixed-size sketches, which merge without shuffling the underlying values."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
)

from adweave.functions.datetimes import month_start

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
REACH_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
# With this many counters, the frequency error is less than 0.04% of the total count.
MAX_TRACKED_ITEMS = 10_000
# Pre-merge per-task sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def estimate_product_reach(products: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate each brand's count of distinct products with impressions, daily and over the trailing `window_days`."""
    by_brand_day = products.filter(col("impressions") > 0).groupBy("brand", "date")
    sketch = hll_sketch_agg("product_item_id", REACH_SKETCH_BITS).alias("sketch")
    rolling_window = (
        Window.partitionBy("brand")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return by_brand_day.agg(count("*").alias("row_count"), sketch).select(
        "brand",
        "date",
        "row_count",
        hll_sketch_estimate("sketch").alias("products_1d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            f"products_{window_days}d"
        ),
    )


def estimate_cpc_quantiles(
    products: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate `quantiles` of row-level cost per click, in micros, for each store, currency and month."""
    clicked = products.filter((col("clicks") > 0) & col("cost_micros").isNotNull())
    estimates = percentile_approx(
        col("cost_micros") / col("clicks"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    by_store_month = clicked.groupBy(
        "brand", "store", "currency_code", month_start("date").alias("month")
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return by_store_month.agg(count("*").alias("row_count"), *quantile_cols)


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up at least `min_share` of the non-null rows of `column`, in a single pass.

    Returns each value with its `estimated_records` and the exact `total_records`. Values just below
    `min_share` may be included because the threshold is lowered by the sketch's maximum error.
    """
    threshold = min_share - 4 / MAX_TRACKED_ITEMS
    if threshold < 1 / MAX_TRACKED_ITEMS:
        raise ValueError(
            f"A share of {min_share} is too small to find with {MAX_TRACKED_ITEMS} counters."
        )
    values = df.dropna(subset=column).withColumn(
        "merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS))
    )
    max_items = lit(MAX_TRACKED_ITEMS)
    partial_sketches = values.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", column, max_items).alias("sketch"),
        count("*").alias("records"),
    )
    # Group by a constant so that an empty input, which has no sketches to combine, returns no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("records").alias("total_records"),
    )
    top_k = call_function(
        "approx_top_k_estimate",
        "sketch",
        lit(min(math.ceil(2 / threshold), MAX_TRACKED_ITEMS)),
    )
    heavy = merged.select(inline(top_k), "total_records").filter(
        col("count") >= threshold * col("total_records")
    )
    return heavy.select(
        col("item").alias(column),
        col("count").alias("estimated_records"),
        "total_records",
    )

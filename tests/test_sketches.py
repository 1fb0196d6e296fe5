"""Compare sketch estimates with exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, when, xxhash64

from adweave import SHOPPING, StackedWarehouse
from adweave.analytics.queries import CLICK_COST_QUANTILES, approx_heavy_campaigns
from adweave.analytics.sketches import (
    estimate_cpc_quantiles,
    find_heavy_hitters,
    estimate_product_reach,
)
from adweave.plans.current import load_products_with_id
from tests.rows import NEW_YEAR


@pytest.fixture(
    scope="module", params=["awkward", "sample", "beyond the sketches' exact range"]
)
def products(request, spark, awkward_dir, sample_dir):
    if request.param in ("awkward", "sample"):
        return load_products_with_id(
            StackedWarehouse(
                spark, awkward_dir if request.param == "awkward" else sample_dir
            )
        )
    row_id = col("id")
    return spark.range(60_000, numPartitions=8).select(
        *(lit("x").alias(name) for name in ("brand", "store", "currency_code")),
        date_add(lit(NEW_YEAR), (row_id % 5 * 9).cast("int")).alias("date"),
        (row_id % 40_009).cast("string").alias("product_item_id"),
        (row_id % 11).alias("impressions"),
        (row_id % 7).alias("clicks"),
        (xxhash64(row_id) % 1_000_000).alias("cost_micros"),
    )


def test_reach_estimate_is_within_five_percent(products):
    product_ids = defaultdict(list)
    for row in products.filter("impressions > 0").collect():
        product_ids[row.brand, row.date].append(row.product_item_id)
    estimates = estimate_product_reach(products).collect()
    assert {(row.brand, row.date): row.row_count for row in estimates} == {
        key: len(ids) for key, ids in product_ids.items()
    }
    for row in estimates:
        for days, estimate in ((1, row.products_1d), (28, row.products_28d)):
            exact = len(
                {
                    item
                    for lag in range(days)
                    for item in product_ids[row.brand, row.date - timedelta(days=lag)]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_rank_error_is_within_half_a_percent(products):
    costs = defaultdict(list)
    for row in products.filter("clicks > 0 AND cost_micros IS NOT NULL").collect():
        costs[row.brand, row.store, row.currency_code, row.date.replace(day=1)].append(
            row.cost_micros / row.clicks
        )
    estimates = estimate_cpc_quantiles(products, CLICK_COST_QUANTILES).collect()
    assert {row[:4]: row.row_count for row in estimates} == {
        key: len(group) for key, group in costs.items()
    }
    for row in estimates:
        sorted_costs = sorted(costs[row[:4]])
        row_count = row.row_count
        for name, quantile in CLICK_COST_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row_count), row_count)
            assert sorted_costs[min_rank - 1] <= row[name] <= sorted_costs[max_rank - 1]


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = exact_counts.total()
    estimates = {value: estimate for value, estimate, _ in heavy_hitters}
    assert {row.total_records for row in heavy_hitters} == {total}
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    assert all(exact_counts[value] >= 0.005 * total for value in estimates)
    assert all(
        abs(estimate - exact_counts[value]) <= 0.001 * total
        for value, estimate in estimates.items()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_finds_heavy_hitter_campaigns(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    id_arrays = (
        StackedWarehouse(spark, data_dir)
        .stack(SHOPPING)
        .select("campaign.id")
        .collect()
    )
    exact_counts = Counter(
        campaign_id for (ids,) in id_arrays for campaign_id in ids or [] if campaign_id
    )
    assert_heavy_hitters(
        approx_heavy_campaigns(spark, data_dir).collect(), exact_counts
    )


def test_finds_heavy_hitter_at_exactly_one_percent_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = col("id")
    value = (
        when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    df = spark.range(400_000, numPartitions=8).select(value.alias("value"))
    assert_heavy_hitters(
        find_heavy_hitters(df, "value").collect(),
        Counter(df.toArrow()["value"].to_pylist()),
    )


def test_empty_input_has_no_heavy_hitters(spark):
    assert find_heavy_hitters(spark.range(5).filter("id < 0"), "id").collect() == []

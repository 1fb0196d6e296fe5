"""Predefined product queries over a directory of stacked tables."""

from pyspark.sql import DataFrame, SparkSession

from adweave.plans.current import load_products_with_id
from adweave.products.assortment import (
    compute_launch_cohorts,
    find_missing_listings,
    build_product_dimension,
)
from adweave.products.identity import cluster_product_ids
from adweave.products.matching import match_products
from adweave.products.overlap import compute_campaign_overlap
from adweave.products.spend import (
    get_top_products,
    find_wasted_spend,
    compute_spend_concentration,
)
from adweave.sources import StackedWarehouse


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's products with their current title and advertised date range."""
    return build_product_dimension(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def product_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that convert in some of a brand's stores but are not advertised in others."""
    return find_missing_listings(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def product_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly product retention, clicks and conversions for each launch-week cohort."""
    return compute_launch_cohorts(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by conversion value per store, currency and month."""
    return get_top_products(load_products_with_id(StackedWarehouse(spark, data_dir)))


def product_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's cumulative share of spend (Pareto curve) over its products."""
    return compute_spend_concentration(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def wasted_product_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that have incurred spend since their last conversion, or without ever converting."""
    return find_wasted_spend(load_products_with_id(StackedWarehouse(spark, data_dir)))


def campaign_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a store's campaigns that advertise the same products on the same days."""
    return compute_campaign_overlap(
        load_products_with_id(StackedWarehouse(spark, data_dir))
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product IDs that share a title or differ only in case."""
    return cluster_product_ids(load_products_with_id(StackedWarehouse(spark, data_dir)))


def product_title_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match product IDs by title and return each ID with its matched product and combined metrics."""
    return match_products(load_products_with_id(StackedWarehouse(spark, data_dir)))

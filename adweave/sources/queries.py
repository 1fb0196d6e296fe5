"""Predefined queries that inspect the raw tables in a stacked warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from adweave.functions.numbers import zero_if_null
from adweave.reports import (
    BATCH_ID,
    CAMPAIGN,
    LANDED_AT,
    LOADER_COLUMNS,
    RUNTIME,
    SHOPPING,
    SOURCE,
    Report,
)
from adweave.settings import NameTag, Settings
from adweave.sources.stacked import StackedWarehouse


def scan_matching_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables that each report would consolidate, with their brand, store and row count."""
    warehouse = StackedWarehouse(spark, data_dir)

    def count_rows_by_source(report: Report) -> DataFrame:
        counts_df = warehouse.stack(report).groupBy(SOURCE).count()
        return (
            warehouse.matching_tables(report)
            .join(counts_df, SOURCE, "left")
            .select(
                SOURCE,
                lower(SOURCE).alias("source_table_lower"),
                lit(report.name).alias("report"),
                "brand",
                "store",
                zero_if_null("count").alias("row_count"),
            )
        )

    return count_rows_by_source(CAMPAIGN).unionByName(count_rows_by_source(SHOPPING))


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and load metadata for raw product rows across all brands and stores, including duplicates."""
    return (
        StackedWarehouse(spark, data_dir)
        .read(SHOPPING)
        .select(SOURCE, "brand", "store", *LOADER_COLUMNS, LANDED_AT)
    )


def tag_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load metadata for each raw campaign row, with the brand derived from the table name."""
    return (
        StackedWarehouse(spark, data_dir)
        .read(CAMPAIGN)
        .select(SOURCE, "brand", RUNTIME, BATCH_ID)
    )


def tag_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load metadata for each raw campaign row, with a constant brand and the store from the table name."""
    settings = Settings(brand=NameTag(from_table_name=False, default="House"))
    raw_df = StackedWarehouse(spark, data_dir).read(CAMPAIGN, settings)
    return raw_df.select(SOURCE, "brand", "store", RUNTIME, BATCH_ID)

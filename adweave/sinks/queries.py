"""Predefined queries that write report rows and read the result back from storage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, split_part

from adweave.functions.numbers import totals
from adweave.operators.columns import with_audit_columns
from adweave.operators.incremental import landed_before
from adweave.plans.presets import (
    FIRST_RUN,
    MANUAL_RUN,
    SECOND_RUN,
    create_empty_target,
    build_settings,
)
from adweave.plans.refresh import refresh
from adweave.plans.unify import build_table_rows
from adweave.reports import CAMPAIGN
from adweave.sinks.merging import upsert_latest
from adweave.sources import StackedWarehouse


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign table from all raw rows in an initial refresh and return it, with one row per key."""
    warehouse = StackedWarehouse(spark, data_dir)
    target = create_empty_target(spark)
    refresh(warehouse, target, warehouse.rates(), build_settings(CAMPAIGN), MANUAL_RUN)
    return target.table(CAMPAIGN).read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign table after upserting rows that landed since the initial load, skipping stale versions."""
    warehouse = StackedWarehouse(spark, data_dir)
    table = create_empty_target(spark).table(CAMPAIGN)
    raw_df = warehouse.read(CAMPAIGN)
    in_first_run = landed_before(FIRST_RUN.time)
    table.replace(
        with_audit_columns(
            build_table_rows(raw_df.filter(in_first_run), CAMPAIGN, warehouse.rates()),
            FIRST_RUN,
        )
    )
    upsert_latest(
        table,
        with_audit_columns(
            build_table_rows(raw_df.filter(~in_first_run), CAMPAIGN, warehouse.rates()),
            SECOND_RUN,
        ),
    )
    return table.read()


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign table and return the date, row count and totals of each partition folder."""
    folder = split_part("_metadata.file_path", lit("/"), lit(-2)).alias("folder")
    written_df = full_load(spark, data_dir).select(
        folder, "date", "clicks", "cost_micros"
    )
    return written_df.groupBy("folder", "date").agg(
        count("*").alias("row_count"), *totals("clicks", "cost_micros")
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign table and return each date's row count, ID range and number of out-of-order rows."""
    written_df = full_load(spark, data_dir).select(
        "date", "campaign_id", "_metadata.file_path", "_metadata.row_index"
    )
    previous_id = lag("campaign_id").over(
        Window.partitionBy("file_path").orderBy("row_index")
    )
    return (
        written_df.withColumn("previous_id", previous_id)
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            F.min("campaign_id").alias("first_campaign_id"),
            F.max("campaign_id").alias("last_campaign_id"),
            count_if(col("previous_id") > col("campaign_id")).alias("unordered_rows"),
        )
    )

"""Predefined queries that build and refresh reports from a folder of stacked tables.

Queries that persist a table write it to a new folder on shared storage, then read it back for the result.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adweave.functions.datetimes import utc_timestamp_ntz
from adweave.functions.numbers import totals
from adweave.operators.incremental import find_cutoff, landed_before, loaded_since
from adweave.plans.changes import compute_metric_changes, detect_rebuild_drift
from adweave.plans.compaction import compact
from adweave.plans.current import current_campaigns, load_current_products
from adweave.plans.presets import (
    BACKFILL_RUN,
    FIRST_RUN,
    MANUAL_RUN,
    MONTHLY_RUNS,
    NEXT_DAY_RUN,
    REPLAY_RUN,
    SECOND_RUN,
    create_empty_target,
    build_settings,
)
from adweave.plans.refresh import backfill, export, refresh
from adweave.plans.repairs import replay_quarantine
from adweave.plans.replay import WarehouseAsOf, rehearse_restart, replay_schedule
from adweave.plans.unify import build_deduplicated_rows
from adweave.reports import (
    CAMPAIGN,
    CAMPAIGN_JSON,
    METRICS,
    RUNTIME,
    SHOPPING,
    SHOPPING_JSON,
    SOURCE,
    Report,
)
from adweave.settings import NameTag, ReportSettings, Settings
from adweave.sinks import TargetSchema
from adweave.sources import StackedWarehouse
from adweave.storage import materialize, create_work_folder

RATE_FEED_STALLS_ON = date(2024, 2, 15)


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified campaign table: every source's newest rows, flattened, with their exchange rates."""
    return _export_and_read(StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN))


def shopping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified product table: every source's newest rows, flattened, with their exchange rates."""
    return _export_and_read(StackedWarehouse(spark, data_dir), build_settings(SHOPPING))


def campaign_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified campaign table from JSON sources, quarantining rows that fail validation."""
    return _export_and_read(
        StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN_JSON)
    )


def shopping_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified product table from JSON sources, quarantining rows that fail validation."""
    return _export_and_read(
        StackedWarehouse(spark, data_dir), build_settings(SHOPPING_JSON)
    )


def campaign_report_no_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified campaign table for users without an exchange rate feed."""
    return _export_and_read(
        StackedWarehouse(spark, data_dir),
        build_settings(CAMPAIGN, currency_conversion=False),
    )


def shopping_report_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified product table with a fixed brand, the third table name token as store, and USD rates only."""
    brand = NameTag(from_table_name=False, default="House")
    store = NameTag(position=2)
    settings = build_settings(SHOPPING, brand=brand, store=store, base_currency="USD")
    return _export_and_read(StackedWarehouse(spark, data_dir), settings)


def campaign_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per campaign and day to avoid double-counting in totals."""
    return current_campaigns(StackedWarehouse(spark, data_dir))


def shopping_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per product, ad group and day to avoid double-counting in totals."""
    return load_current_products(StackedWarehouse(spark, data_dir))


def campaign_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign table after an initial load and an incremental refresh with a 30-day lookback."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN)
    )


def shopping_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after an initial load and an incremental refresh with a 30-day lookback."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(SHOPPING)
    )


def campaign_incremental_refresh_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign table after an initial load and an incremental refresh, both from JSON sources."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN_JSON)
    )


def shopping_incremental_refresh_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after an initial load and an incremental refresh, both from JSON sources."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(SHOPPING_JSON)
    )


def campaign_refresh_key_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the campaign table without the name in the merge key, so a rename replaces the existing row."""
    overrides = ReportSettings(
        key=("date", "campaign_id"), cluster_by=("date", "campaign_id")
    )
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN, overrides)
    )


def campaign_refresh_partition_override(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Refresh a campaign table partitioned by store, where an updated row can move between partitions."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir),
        build_settings(CAMPAIGN, ReportSettings(partition_by="store")),
    )


def shopping_refresh_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product table with amounts in the reporting currency and load times in each source's time zone."""
    warehouse = StackedWarehouse(spark, data_dir)
    offsets = warehouse.timezone_offsets().filter(
        col(SOURCE).isin(warehouse.sources(SHOPPING).names())
    )
    conversion_settings = {
        "amount_conversion": True,
        "timezone_conversion": True,
        "timezone_offsets": dict(offsets.collect()),
    }
    return _refresh_and_read(warehouse, build_settings(SHOPPING, **conversion_settings))


def shopping_source_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product table, then backfill the full history of stores added since the initial load."""
    warehouse = StackedWarehouse(spark, data_dir)
    settings = build_settings(SHOPPING)
    target = _run_initial_load(warehouse, settings, warehouse.rates())
    refresh(warehouse, target, warehouse.rates(), settings, SECOND_RUN)
    sources = warehouse.table("source_catalog").filter(
        col(SOURCE).isin(warehouse.sources(SHOPPING).names())
    )
    new_sources = [
        row[SOURCE]
        for row in sources.filter(
            col("created_at") >= utc_timestamp_ntz(FIRST_RUN.time)
        ).collect()
    ]
    backfill(
        warehouse,
        target,
        warehouse.rates(),
        replace(settings, backfill_sources=new_sources),
        BACKFILL_RUN,
    )
    return target.table(SHOPPING).read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table from JSON sources, then merge in quarantined rows that are valid after repair."""
    warehouse = StackedWarehouse(spark, data_dir)
    target = create_empty_target(spark)
    settings = build_settings(SHOPPING_JSON)
    refresh(warehouse, target, warehouse.rates(), settings, MANUAL_RUN)
    repairs = warehouse.table("shopping_json_repairs")
    replay_quarantine(
        warehouse,
        target,
        SHOPPING_JSON,
        repairs,
        warehouse.rates(),
        settings,
        REPLAY_RUN,
    )
    return target.table(SHOPPING_JSON).read()


def shopping_refresh_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh the product table from JSON sources, applying user-supplied repairs in both runs."""
    warehouse = StackedWarehouse(spark, data_dir)
    target = create_empty_target(spark)
    settings = build_settings(SHOPPING_JSON)
    repairs = {SHOPPING_JSON.name: warehouse.table("shopping_json_repairs")}
    refresh(
        WarehouseAsOf(warehouse, FIRST_RUN.time),
        target,
        warehouse.rates(),
        settings,
        FIRST_RUN,
        repairs,
    )
    refresh(warehouse, target, warehouse.rates(), settings, SECOND_RUN, repairs)
    return target.table(SHOPPING_JSON).read()


def campaign_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign table after an initial load and a next-day refresh with a one-day lookback."""
    warehouse = StackedWarehouse(spark, data_dir)
    settings = build_settings(CAMPAIGN, lookback_days=1)
    target = _run_initial_load(warehouse, settings, warehouse.rates())
    refresh(
        WarehouseAsOf(warehouse, NEXT_DAY_RUN.time),
        target,
        warehouse.rates(),
        settings,
        NEXT_DAY_RUN,
    )
    return target.table(CAMPAIGN).read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the campaign table with a seven-day lookback, which reads less data but misses more late arrivals."""
    return _refresh_and_read(
        StackedWarehouse(spark, data_dir), build_settings(CAMPAIGN, lookback_days=7)
    )


def campaign_refresh_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates in a refreshed campaign table initially loaded while the rate feed was lagging.

    The refresh corrects rows within its lookback window. Older rows keep the fallback rate.
    """
    warehouse = StackedWarehouse(spark, data_dir)
    settings = build_settings(CAMPAIGN)
    target = _run_initial_load(
        warehouse, settings, warehouse.rates().filter(col("date") < RATE_FEED_STALLS_ON)
    )
    refresh(warehouse, target, warehouse.rates(), settings, SECOND_RUN)
    rate_columns = ("currency_code", "exchange_currency_rate", "exchange_currency_code")
    return (
        target.table(CAMPAIGN)
        .read()
        .select(*CAMPAIGN.key, *rate_columns, RUNTIME, "_run_id")
    )


def campaign_full_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a full refresh adds or changes in a campaign table maintained with a 30-day lookback."""
    warehouse = StackedWarehouse(spark, data_dir)
    settings = build_settings(CAMPAIGN)
    target = _run_initial_load(warehouse, settings, warehouse.rates())
    refresh(warehouse, target, warehouse.rates(), settings, SECOND_RUN)
    incremental_snapshot = materialize(target.table(CAMPAIGN).read())
    refresh(
        warehouse,
        target,
        warehouse.rates(),
        replace(settings, full_refresh=True),
        MANUAL_RUN,
    )
    return detect_rebuild_drift(
        incremental_snapshot, target.table(CAMPAIGN).read(), CAMPAIGN.key
    )


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both tables, refresh only the campaign report, and return daily totals for both."""
    warehouse = StackedWarehouse(spark, data_dir)
    target = _run_initial_load(warehouse, Settings(), warehouse.rates())
    refresh(warehouse, target, warehouse.rates(), build_settings(CAMPAIGN), SECOND_RUN)

    def build_summary(report: Report) -> DataFrame:
        run_totals = _aggregate_by_run(target.table(report).read()).drop(
            "newest_runtime"
        )
        return run_totals.select(lit(report.name).alias("report"), "*")

    return build_summary(CAMPAIGN).unionByName(build_summary(SHOPPING))


def campaign_scheduled_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five consecutive monthly refreshes of the same campaign table and return the run log."""
    warehouse = StackedWarehouse(spark, data_dir)
    run_log = replay_schedule(
        warehouse,
        create_empty_target(spark),
        warehouse.rates(),
        build_settings(CAMPAIGN),
        MONTHLY_RUNS,
    )
    return run_log.drop("report")


def shopping_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table's daily totals after a refresh fails mid-write and is restarted."""
    warehouse = StackedWarehouse(spark, data_dir)
    settings = build_settings(SHOPPING)
    target = _run_initial_load(warehouse, settings, warehouse.rates())
    rehearse_restart(warehouse, target, warehouse.rates(), settings, SECOND_RUN)
    return _aggregate_by_run(target.table(SHOPPING).read())


def shopping_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of a product table refresh, for updating totals without scanning the table."""
    raw = StackedWarehouse(spark, data_dir).read(SHOPPING)
    # Skip exchange rates: they never affect which row's metrics are kept.
    initial_load = build_deduplicated_rows(
        raw.filter(landed_before(FIRST_RUN.time)), SHOPPING, rates=None
    )
    existing = materialize(initial_load.select(*SHOPPING.key, *METRICS, RUNTIME))
    incoming = build_deduplicated_rows(
        loaded_since(raw, find_cutoff(existing, Settings().lookback_days)),
        SHOPPING,
        rates=None,
    )
    return compute_metric_changes(existing, incoming, SHOPPING.key)


def shopping_raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source raw product row counts before and after dropping superseded rows."""
    warehouse = StackedWarehouse(spark, data_dir)
    stacked_table = warehouse.table("shopping_raw")
    raw = (
        warehouse.sources(SHOPPING)
        .consolidate(stacked_table)
        .select(*stacked_table.columns)
    )
    return compact(raw, SHOPPING, create_work_folder(spark) / "shopping_raw")


def _export_and_read(warehouse: StackedWarehouse, settings: Settings) -> DataFrame:
    (report,) = settings.enabled_reports()
    target = create_empty_target(warehouse.spark)
    export(
        warehouse,
        target,
        warehouse.rates() if settings.currency_conversion else None,
        settings,
        MANUAL_RUN,
    )
    return target.table(report, keyed=False).read()


def _run_initial_load(
    warehouse: StackedWarehouse, settings: Settings, rates: DataFrame
) -> TargetSchema:
    target = create_empty_target(warehouse.spark)
    refresh(
        WarehouseAsOf(warehouse, FIRST_RUN.time), target, rates, settings, FIRST_RUN
    )
    return target


def _refresh_and_read(warehouse: StackedWarehouse, settings: Settings) -> DataFrame:
    (report,) = settings.enabled_reports()
    target = _run_initial_load(warehouse, settings, warehouse.rates())
    refresh(warehouse, target, warehouse.rates(), settings, SECOND_RUN)
    return target.table(report).read()


def _aggregate_by_run(df: DataFrame) -> DataFrame:
    return df.groupBy("date", "_run_id").agg(
        count("*").alias("row_count"),
        *totals("clicks", "cost_micros"),
        F.max(RUNTIME).alias("newest_runtime")
    )

"""Predefined queries that each show the effect of one pipeline step on a directory of stacked tables.

They help trace a value in a unified table back to its raw rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adweave.functions.countries import country_name
from adweave.functions.datetimes import (
    add_time,
    calendar_day,
    date_from_millis,
    timestamp_from_millis,
)
from adweave.functions.numbers import from_micros
from adweave.operators.columns import (
    with_audit_columns,
    with_defaults,
    with_loader_columns,
    drop_columns_strict,
)
from adweave.operators.incremental import (
    find_cutoff,
    landed_before,
    loaded_since,
    lookback_cutoff,
)
from adweave.operators.rates import (
    RATE,
    RATE_CODE,
    attach_rates,
    join_rates,
    with_converted_amounts,
)
from adweave.operators.timezones import with_local_times
from adweave.operators.unnest import (
    unnest,
    unnest_child,
    unnest_json_column,
    unnest_json_field,
)
from adweave.operators.versions import keep_latest_versions, with_version_rank
from adweave.plans.current import current_campaigns, flat_rows
from adweave.plans.presets import FIRST_RUN, MANUAL_RUN, build_settings
from adweave.plans.unify import flatten, build_report_rows, decode_valid_records
from adweave.reports import (
    BATCH_ID,
    CAMPAIGN,
    CAMPAIGN_JSON,
    LANDED_AT,
    LOADER_COLUMNS,
    METRICS,
    RUNTIME,
    SHOPPING,
    SHOPPING_JSON,
    SOURCE,
    Report,
)
from adweave.settings import Settings
from adweave.sources import StackedWarehouse

PARAMETERS = "url_custom_parameters"
TRACKING_SCHEMA = f"""
    {SOURCE} string, {RUNTIME} bigint,
    campaign array<struct<id: bigint, {PARAMETERS}: array<struct<key: string, value: string>>>>
"""
_SPEND_COLUMNS = (SOURCE, "date", "campaign_id", "currency_code", "cost_micros")


def unnest_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the metrics records of the raw campaign rows. Rows without any are kept with nulls."""
    raw_df = StackedWarehouse(spark, data_dir).stack(CAMPAIGN)
    return unnest(raw_df, "metrics").select(SOURCE, RUNTIME, "metrics.*")


def unnest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the segments records of the raw JSON product rows as strings. Rows without any are dropped."""
    raw_df = StackedWarehouse(spark, data_dir).stack(SHOPPING_JSON)
    segments = unnest_json_column(
        raw_df, "segments", ["date", "product_item_id", "product_title"]
    )
    return segments.select(SOURCE, "loader_batch_runtime", "segments.*")


def unnest_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw product row into the Cartesian product of its six record arrays."""
    raw_df = StackedWarehouse(spark, data_dir).stack(SHOPPING)
    return flatten(raw_df, SHOPPING).select(SOURCE, *SHOPPING.key, "clicks", RUNTIME)


def unnest_child_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tracking parameters of each raw campaign. Campaigns without any are kept with nulls."""
    campaigns = unnest(
        StackedWarehouse(spark, data_dir).table("campaign_raw", TRACKING_SCHEMA),
        "campaign",
    )
    return _select_tracking_parameters(
        unnest_child(campaigns, "campaign", PARAMETERS), RUNTIME
    )


def unnest_child_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tracking parameters of each raw JSON campaign, including those encoded as a string."""
    campaigns = unnest_json_column(
        StackedWarehouse(spark, data_dir).stack(CAMPAIGN_JSON),
        "campaign",
        ["id", PARAMETERS],
    )
    parameters = unnest_json_field(campaigns, "campaign", PARAMETERS, ["key", "value"])
    return _select_tracking_parameters(parameters, "loader_batch_runtime")


def project_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the campaign report's fields from every typed row, before deduplication."""
    return _load_flattened_rows(spark, data_dir, CAMPAIGN).select(
        SOURCE, *(field.column for field in CAMPAIGN.fields)
    )


def project_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the campaign report's fields from every valid JSON row, cast to their types."""
    raw_df = StackedWarehouse(spark, data_dir).read(
        CAMPAIGN_JSON, build_settings(CAMPAIGN_JSON)
    )
    df = flatten(decode_valid_records(raw_df, CAMPAIGN_JSON), CAMPAIGN_JSON)
    return df.select(SOURCE, *(field.column for field in CAMPAIGN_JSON.fields))


def default_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every loaded product row, with a null product id or title defaulted to ''."""
    return with_defaults(
        _load_flattened_rows(spark, data_dir, SHOPPING), SHOPPING.null_defaults
    ).select(*SHOPPING.key, RUNTIME)


def normalize_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader columns of the raw JSON campaign rows, renamed to match the unified tables."""
    raw_df = StackedWarehouse(spark, data_dir).stack(CAMPAIGN_JSON)
    return with_loader_columns(raw_df, CAMPAIGN_JSON).select(SOURCE, *LOADER_COLUMNS)


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every loaded campaign row, with audit columns for a run's time and id."""
    return with_audit_columns(
        _load_flattened_rows(spark, data_dir, CAMPAIGN).select(*CAMPAIGN.key, RUNTIME),
        MANUAL_RUN,
    )


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded campaign row without its load metadata columns."""
    df = _load_flattened_rows(spark, data_dir, CAMPAIGN)
    return drop_columns_strict(df, SOURCE, LANDED_AT, *LOADER_COLUMNS)


def incremental_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runtime cutoff for refreshing the campaign table after its initial build."""
    loaded_df = (
        StackedWarehouse(spark, data_dir)
        .read(CAMPAIGN)
        .filter(landed_before(FIRST_RUN.time))
    )
    return loaded_df.agg(
        F.max(RUNTIME).alias("newest_runtime"),
        lookback_cutoff(Settings().lookback_days).alias("cutoff"),
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw campaign rows read by the incremental refresh after the initial build."""
    raw_df = StackedWarehouse(spark, data_dir).read(CAMPAIGN)
    cutoff = find_cutoff(
        raw_df.filter(landed_before(FIRST_RUN.time)), Settings().lookback_days
    )
    return loaded_since(raw_df, cutoff).select(SOURCE, RUNTIME, BATCH_ID, LANDED_AT)


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full campaign load history, with each key's versions ranked from newest to oldest."""
    metric_columns = [field.column for field in CAMPAIGN.records["metrics"]]
    df = _load_flattened_rows(spark, data_dir, CAMPAIGN).select(
        SOURCE, *CAMPAIGN.key, *metric_columns, RUNTIME
    )
    return with_version_rank(df, [SOURCE, *CAMPAIGN.key])


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest campaign rows for each source and key, including ties."""
    df = _load_flattened_rows(spark, data_dir, CAMPAIGN).select(
        SOURCE, *CAMPAIGN.key, *METRICS, RUNTIME
    )
    return keep_latest_versions(df, [SOURCE, *CAMPAIGN.key])


def fx_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign fetch beside each exchange rate of its day and currency, or nulls if there is none."""
    joined_df = join_rates(
        _load_flattened_rows(spark, data_dir, CAMPAIGN),
        StackedWarehouse(spark, data_dir).rates(),
    )
    return joined_df.select(*_SPEND_COLUMNS, "from_currency_code", "value")


def fx_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach exchange rates to every loaded campaign row, falling back to 1 and the row's own currency."""
    enriched_df = attach_rates(
        _load_flattened_rows(spark, data_dir, CAMPAIGN),
        StackedWarehouse(spark, data_dir).rates(),
    )
    return enriched_df.select(*_SPEND_COLUMNS, RATE, RATE_CODE)


def fx_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded campaign row with conversion disabled: a rate of 1 and a null exchange currency code."""
    return attach_rates(
        _load_flattened_rows(spark, data_dir, CAMPAIGN), rates=None
    ).select(*_SPEND_COLUMNS, RATE, RATE_CODE)


def convert_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product report's cost and conversion value using each row's exchange rate."""
    warehouse = StackedWarehouse(spark, data_dir)
    df = build_report_rows(
        warehouse.read(SHOPPING), SHOPPING, warehouse.rates()
    ).select(
        *("brand", "store", "date", "campaign_id", "ad_group_id", "product_item_id"),
        *("currency_code", RATE_CODE, RATE, "cost_micros", "conversions_value"),
    )
    amounts = {
        "converted_cost": from_micros(col("cost_micros")),
        "converted_value": col("conversions_value"),
    }
    return with_converted_amounts(df, amounts)


def to_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw JSON campaign row's date string and landing time to calendar dates."""
    segments = unnest_json_column(
        StackedWarehouse(spark, data_dir).stack(CAMPAIGN_JSON), "segments", ["date"]
    )
    return segments.select(
        SOURCE,
        col("segments.date").alias("date_text"),
        calendar_day(col("segments.date")).alias("report_date"),
        calendar_day(col(LANDED_AT)).alias("landed_date"),
    )


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw product row's runtime to a timestamp and a UTC date."""
    raw_df = (
        StackedWarehouse(spark, data_dir)
        .stack(SHOPPING)
        .select(SOURCE, BATCH_ID, RUNTIME)
    )
    runtime = col(RUNTIME)
    return raw_df.withColumns(
        {
            "loaded_at": timestamp_from_millis(runtime),
            "load_date": date_from_millis(runtime),
        }
    )


def datetime_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each raw campaign row's landing time by minute, hour, day and month intervals."""
    intervals = {
        "plus_90_minutes": (90, "minute"),
        "minus_7_hours": (-7, "hour"),
        "minus_30_days": (-30, "day"),
        "plus_1_month": (1, "month"),
    }
    raw_df = (
        StackedWarehouse(spark, data_dir)
        .stack(CAMPAIGN)
        .select(SOURCE, BATCH_ID, LANDED_AT)
    )
    return raw_df.withColumns(
        {
            name: add_time(col(LANDED_AT), *interval)
            for name, interval in intervals.items()
        }
    )


def shift_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product row's landing time to its source table's time zone. The report date is not shifted."""
    warehouse = StackedWarehouse(spark, data_dir)
    df = unnest(warehouse.stack(SHOPPING), "segments").select(
        SOURCE, "segments.date", LANDED_AT
    )
    return with_local_times(
        df, warehouse.timezone_offsets(), {"local_landed_at": LANDED_AT}
    )


def store_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current campaign row's store and currency codes to country names."""
    return current_campaigns(StackedWarehouse(spark, data_dir)).select(
        "date",
        "campaign_id",
        "store",
        country_name(col("store")).alias("store_name"),
        "currency_code",
        country_name(col("currency_code")).alias("currency_country"),
    )


def _load_flattened_rows(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    return flat_rows(StackedWarehouse(spark, data_dir), report)


def _select_tracking_parameters(df: DataFrame, runtime_column: str) -> DataFrame:
    return df.select(
        SOURCE,
        runtime_column,
        col("campaign.id").alias("campaign_id"),
        col(f"{PARAMETERS}.key").alias("parameter_key"),
        col(f"{PARAMETERS}.value").alias("parameter_value"),
    )

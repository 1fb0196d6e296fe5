"""Deduplicated inputs for analyses, with exactly one row per campaign or product per day.

The unified tables keep one row per historical campaign name and may keep one per source, so summing
them double-counts renamed campaigns and overlapping sources. These rows are safe to aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweave.functions.numbers import finite
from adweave.operators.columns import with_defaults
from adweave.operators.keys import key_hash_column_name
from adweave.operators.versions import deduplicate_versions
from adweave.plans.unify import flatten, sample_keys, decode_valid_records
from adweave.reports import (
    BATCH_ID,
    CAMPAIGN,
    METRICS,
    RUNTIME,
    SHOPPING,
    Encoding,
    Report,
)
from adweave.settings import Settings
from adweave.sinks import Quarantine
from adweave.sources import Warehouse

CAMPAIGN_DAY = ("date", "campaign_id")

_CHANNEL = "campaign_advertising_channel_type"
_METRIC_AND_LOAD_COLUMNS = (
    "clicks",
    "conversions",
    "cost_micros",
    "conversions_value",
    "impressions",
    RUNTIME,
    BATCH_ID,
)
CAMPAIGN_COLUMNS = (
    *CAMPAIGN_DAY,
    "brand",
    "store",
    "currency_code",
    "campaign_name",
    "channel_type",
    *_METRIC_AND_LOAD_COLUMNS,
)
PRODUCT_COLUMNS = (
    *SHOPPING.key,
    "brand",
    "store",
    "currency_code",
    "channel_type",
    *_METRIC_AND_LOAD_COLUMNS,
)

CAMPAIGN_INPUT = CAMPAIGN.narrowed({*CAMPAIGN.key, "currency_code", _CHANNEL, *METRICS})
PRODUCT_INPUT = SHOPPING.narrowed({*SHOPPING.key, "currency_code", _CHANNEL, *METRICS})


def current_campaigns(
    warehouse: Warehouse,
    settings: Settings = Settings(),
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Return the latest version for each campaign and day, across all sources and campaign names."""
    df, key_sample = _load_rows_and_sample(
        warehouse, CAMPAIGN_INPUT, settings, quarantine
    )
    return _deduplicate_fetches(campaign_fetches(df), CAMPAIGN_DAY, key_sample)


def load_campaign_versions(
    warehouse: Warehouse,
    settings: Settings = Settings(),
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Return the version history of each campaign and day, with one row per non-null runtime."""
    df, key_sample = _load_rows_and_sample(
        warehouse, CAMPAIGN_INPUT, settings, quarantine
    )
    return _deduplicate_fetches(
        campaign_fetches(df).filter(col(RUNTIME).isNotNull()),
        [*CAMPAIGN_DAY, RUNTIME],
        key_sample,
    )


def load_current_products(
    warehouse: Warehouse,
    settings: Settings = Settings(),
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Return the latest version for each shopping report key, across all sources."""
    df, key_sample = _load_rows_and_sample(
        warehouse, PRODUCT_INPUT, settings, quarantine
    )
    versions = with_defaults(_clean_rows(df), SHOPPING.null_defaults).select(
        *PRODUCT_COLUMNS
    )
    return _deduplicate_fetches(versions, SHOPPING.key, key_sample)


def load_products_with_id(
    warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows from `load_current_products` that have a non-empty product ID."""
    return load_current_products(warehouse, settings).filter(
        col("product_item_id") != ""
    )


def flat_rows(
    warehouse: Warehouse,
    output_report: Report,
    settings: Settings = Settings(),
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Load all row versions from either encoding, flattened to the schema of the typed `output_report`.

    Typed sources are pruned to the requested fields. JSON sources are validated on all fields and must
    have numeric IDs. Rejected rows are written to `quarantine` if given; otherwise their count is logged.
    """
    return _load_rows_and_sample(warehouse, output_report, settings, quarantine)[0]


def cast_to_report_schema(df: DataFrame, report: Report) -> DataFrame:
    """Cast flattened columns to the report's types, e.g. fractional micros from JSON to integers."""
    mismatched_fields = [
        field
        for field in report.fields
        if df.schema[field.column].dataType != field.type
    ]
    return df.withColumns(
        {
            field.column: col(field.column).try_cast(field.type)
            for field in mismatched_fields
        }
    )


def campaign_fetches(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the cleaned rows that pass `filter_attributable_rows`, with `CAMPAIGN_COLUMNS` and `extra_columns`."""
    return _clean_rows(df).select(*CAMPAIGN_COLUMNS, *extra_columns)


def filter_attributable_rows(df: DataFrame) -> DataFrame:
    """Keep flattened rows that have a date and a campaign ID. An ID of 0 is treated as missing."""
    return df.filter(col("date").isNotNull() & (col("campaign_id") != 0))


def _load_rows_and_sample(
    warehouse: Warehouse,
    output_report: Report,
    settings: Settings,
    quarantine: Quarantine | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the flattened rows (see `flat_rows`) and a key sample of the same records (see `sample_keys`)."""
    source_report = settings.report(output_report.name).with_numeric_ids()
    if source_report.encoding is Encoding.TYPED:
        source_report = source_report.narrowed(
            [field.column for field in output_report.fields]
        )
    records = decode_valid_records(
        warehouse.read(source_report, settings), source_report, quarantine
    )
    return cast_to_report_schema(
        flatten(records, source_report), output_report
    ), sample_keys(records, output_report)


def _deduplicate_fetches(
    versions: DataFrame, key: Sequence[str], key_sample: DataFrame
) -> DataFrame:
    return deduplicate_versions(
        versions, key, filter_attributable_rows(key_sample)
    ).drop(key_hash_column_name(key))


def _clean_rows(df: DataFrame) -> DataFrame:
    finite_metrics = {
        metric: finite(col(metric)) for metric in ("conversions", "conversions_value")
    }
    return filter_attributable_rows(df).withColumns(
        {**finite_metrics, "channel_type": col(_CHANNEL)}
    )

"""Built-in data quality queries over a directory of stacked tables."""

from pyspark.sql import DataFrame, SparkSession

from adweave.plans.current import (
    CAMPAIGN_DAY,
    filter_attributable_rows,
    current_campaigns,
    load_current_products,
    flat_rows,
)
from adweave.plans.presets import FIRST_RUN, build_settings
from adweave.plans.unify import build_report_rows, decode_valid_records
from adweave.quality.duplicates import find_duplicate_keys, find_double_counted_spend
from adweave.quality.loads import compare_lookbacks, find_date_gaps, compute_freshness
from adweave.quality.reconciliation import (
    compare_encodings,
    compare_with_products,
    filter_by_stores,
)
from adweave.quality.records import (
    profile_arrays,
    profile_json_fields,
    write_clean_and_quarantine,
)
from adweave.reports import (
    CAMPAIGN,
    CAMPAIGN_JSON,
    SHOPPING,
    SHOPPING_JSON,
    SOURCE,
    Report,
)
from adweave.sources import StackedWarehouse
from adweave.storage import create_work_folder

LOOKBACKS_TO_COMPARE = (7, 30, 60)
# Reading one field per record is enough to determine array lengths and null elements.
ONE_FIELD_OF_EACH_RECORD = (
    "currency_code",
    "campaign_id",
    "ad_group_id",
    "clicks",
    "date",
    "shopping_performance_view_resource_name",
)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign source's lag behind the freshest source, longest load gap and late row count."""
    warehouse = StackedWarehouse(spark, data_dir)
    return compute_freshness(
        warehouse.matching_tables(CAMPAIGN), warehouse.stack(CAMPAIGN)
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a refresh would read and miss per product source with a 7, 30 or 60 day lookback."""
    warehouse = StackedWarehouse(spark, data_dir)
    tables = warehouse.matching_tables(SHOPPING)
    raw = warehouse.read(SHOPPING)
    return compare_lookbacks(tables, raw, FIRST_RUN.time, LOOKBACKS_TO_COMPARE)


def campaign_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps in each campaign's history as backfill candidates."""
    return find_date_gaps(
        filter_attributable_rows(
            flat_rows(
                StackedWarehouse(spark, data_dir), CAMPAIGN.narrowed(CAMPAIGN_DAY)
            )
        )
    )


def nested_array_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw product arrays by source and column to show where flattening causes fan-out or nulls."""
    raw = StackedWarehouse(spark, data_dir).stack(
        SHOPPING.narrowed(ONE_FIELD_OF_EACH_RECORD)
    )
    return profile_arrays(raw, list(SHOPPING.records))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of each JSON campaign source to detect schema drift."""
    return profile_json_fields(
        StackedWarehouse(spark, data_dir).stack(CAMPAIGN_JSON), CAMPAIGN_JSON
    )


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw JSON product rows into clean and quarantine tables, and return all validation errors."""
    raw = StackedWarehouse(spark, data_dir).stack(SHOPPING_JSON)
    work_folder = create_work_folder(spark)
    errors = write_clean_and_quarantine(
        raw, SHOPPING_JSON, work_folder / "clean", work_folder / "quarantine"
    )
    return errors.select(
        SOURCE,
        "loader_batch_id",
        "loader_batch_runtime",
        "column_name",
        "reason",
        "raw_text",
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate merge keys in the product report that would break an upsert."""
    warehouse = StackedWarehouse(spark, data_dir)
    return find_duplicate_keys(
        build_report_rows(warehouse.read(SHOPPING), SHOPPING, warehouse.rates()),
        SHOPPING.key,
    )


def rename_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend that the campaign report double-counts because a renamed campaign has one row per name."""
    warehouse = StackedWarehouse(spark, data_dir)
    return find_double_counted_spend(
        build_report_rows(warehouse.read(CAMPAIGN), CAMPAIGN, rates=None),
        current_campaigns(warehouse),
    )


def encoding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the campaign reports from typed and JSON sources, e.g. during a warehouse migration."""
    warehouse = StackedWarehouse(spark, data_dir)

    def build_for_shared_stores(report: Report, other_report: Report) -> DataFrame:
        """Build `report` for only the stores that also have source tables in the other encoding."""
        raw = warehouse.read(report, build_settings(report))
        shared_rows = filter_by_stores(
            raw, warehouse.matching_tables(other_report, build_settings(other_report))
        )
        return build_report_rows(
            decode_valid_records(shared_rows, report), report, warehouse.rates()
        )

    return compare_encodings(
        build_for_shared_stores(CAMPAIGN, CAMPAIGN_JSON),
        build_for_shared_stores(CAMPAIGN_JSON, CAMPAIGN),
    )


def campaign_shopping_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product campaign's daily totals against the sum of its product rows."""
    warehouse = StackedWarehouse(spark, data_dir)
    return compare_with_products(
        current_campaigns(warehouse), load_current_products(warehouse)
    )

"""Transform raw rows into report rows: flatten, keep the latest versions and join exchange rates.

All sources share one query plan, so a report needs one shuffle regardless of the number of sources.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweave.errors import SettingsError
from adweave.functions.datetimes import timestamp_ntz_from_millis
from adweave.functions.numbers import from_micros
from adweave.operators.columns import with_defaults
from adweave.operators.json_records import (
    validate_records,
    get_valid_records,
    get_rejected_rows,
    clear_valid_json_text,
)
from adweave.operators.rates import (
    RATE_TABLE_COLUMNS,
    attach_rates,
    deduplicate_daily_rates,
    with_converted_amounts,
)
from adweave.operators.skew import sample_rows
from adweave.operators.timezones import with_local_times
from adweave.operators.unnest import project_fields, unnest
from adweave.operators.versions import deduplicate_versions, keep_latest_versions
from adweave.reports import (
    AUDIT_COLUMNS,
    CONVERTED_COLUMNS,
    LANDED_AT,
    LOCAL_LOADED_AT,
    OFFSET_MINUTES,
    RUNTIME,
    SOURCE,
    Encoding,
    Report,
)
from adweave.settings import Run, Settings
from adweave.sinks import Quarantine
from adweave.storage import WorkFolder, create_work_folder

log = logging.getLogger(__name__)


def resolve_rates(rates: DataFrame | None, settings: Settings) -> DataFrame | None:
    """Validate the rate table and filter it to the base currency, if set. Return None if conversion is disabled."""
    if not settings.currency_conversion:
        return None
    if rates is None:
        raise SettingsError(
            "Currency conversion is on, but no exchange rate table was given."
        )
    missing_columns = [
        column for column in RATE_TABLE_COLUMNS if column not in rates.columns
    ]
    if missing_columns:
        raise SettingsError(
            f"The exchange rate table lacks the columns {missing_columns}."
        )
    if settings.base_currency is None:
        return rates
    return rates.filter(col("from_currency_code") == settings.base_currency)


def decode(
    raw_rows: DataFrame, report: Report, work_folder: WorkFolder
) -> tuple[DataFrame, DataFrame | None]:
    """Split raw rows into valid rows with typed records, and rejected rows.

    Typed input is always valid, so the second result is None. JSON is expensive to parse, so it is
    parsed once and materialized in `work_folder`, and both results are read from that table.
    """
    if report.encoding is Encoding.TYPED:
        return raw_rows, None
    validated = work_folder.keep(
        clear_valid_json_text(validate_records(raw_rows, report))
    )
    return get_valid_records(validated), get_rejected_rows(validated)


def decode_valid_records(
    raw_rows: DataFrame, report: Report, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the valid rows from `decode`. Write rejected rows to `quarantine` if given, or log their count."""
    if report.encoding is Encoding.TYPED:
        return raw_rows
    work_folder = create_work_folder(raw_rows.sparkSession)
    valid_records, rejected_rows = decode(raw_rows, report, work_folder)
    work_folder.remove_on_exit()
    if quarantine:
        quarantine.add_run(rejected_rows, Run("analysis").label)
    elif rejected_count := rejected_rows.count():
        log.warning(
            "Left out %d raw %s rows that failed validation",
            rejected_count,
            report.name,
        )
    return valid_records


def flatten(records: DataFrame, report: Report) -> DataFrame:
    """Explode each row's record arrays into their Cartesian product and select the report's fields as columns.

    A typed row with a missing record is kept, with null fields. A JSON row with a missing record is dropped.
    """
    return project_fields(
        unnest(records, *report.records, outer=report.encoding is Encoding.TYPED),
        report.fields,
    )


def build_report_rows(
    records: DataFrame, report: Report, rates: DataFrame | None
) -> DataFrame:
    """Each source's newest rows for every key, with their exchange rates and without audit columns.

    A key can occur several times: through tied loads, in two sources, or with two rates for its
    day. Null defaults are applied after the choice, so a null id and an id of 0 do not compete.
    """
    key_report = report.narrowed(report.key)
    key_sample = flatten(sample_rows(records), key_report)
    # JSON rows missing any record are dropped, so flattening only the key's records would keep too many rows.
    key_rows = (
        flatten(records, key_report) if report.encoding is Encoding.TYPED else None
    )
    latest = keep_latest_versions(
        flatten(records, report),
        [SOURCE, *report.key],
        sample=key_sample,
        narrow=key_rows,
    )
    df = _with_timezone_offsets(with_defaults(latest, report.null_defaults), report)
    return _select_report_columns(_enrich_rows(df, report, rates), report)


def build_deduplicated_rows(
    records: DataFrame, report: Report, rates: DataFrame | None
) -> DataFrame:
    """Return the top-ranked row of `build_report_rows` for each key, since an upsert needs unique keys.

    The full report does not have to be built first. A key's top-ranked row is always among the latest
    from its source. Currency also precedes the rate columns in the sort order, so rows and rates can
    be deduplicated independently.
    """
    return _select_report_columns(build_table_rows(records, report, rates), report)


def build_table_rows(
    records: DataFrame, report: Report, rates: DataFrame | None
) -> DataFrame:
    """Like `build_deduplicated_rows`, but keep the key hash so a table can validate the key without a shuffle."""
    records = _with_timezone_offsets(records, report).drop(SOURCE, LANDED_AT)
    df = with_defaults(flatten(records, report), report.null_defaults)
    daily_rates = None if rates is None else deduplicate_daily_rates(rates)
    return _enrich_rows(
        deduplicate_versions(df, report.key, sample_keys(records, report)),
        report,
        daily_rates,
    )


def sample_keys(records: DataFrame, report: Report) -> DataFrame:
    """Sample the records with `sample_rows`, flatten only the key fields and apply their null defaults."""
    key_defaults = {
        column: value
        for column, value in report.null_defaults.items()
        if column in report.key
    }
    return with_defaults(
        flatten(sample_rows(records), report.narrowed(report.key)), key_defaults
    )


def _with_timezone_offsets(df: DataFrame, report: Report) -> DataFrame:
    if report.offset_hours is None:
        return df
    hours = pa.array(report.offset_hours.values(), pa.float64())
    offsets = pa.table(
        {
            SOURCE: pa.array(list(report.offset_hours), pa.string()),
            "offset_hours": hours,
        }
    )
    return with_local_times(df, df.sparkSession.createDataFrame(offsets), {})


def _enrich_rows(df: DataFrame, report: Report, rates: DataFrame | None) -> DataFrame:
    """Add the exchange rate, plus converted amounts and local times if the report includes them."""
    df = attach_rates(df, rates)
    if report.converts_amounts:
        amounts = from_micros(col("cost_micros")), col("conversions_value")
        df = with_converted_amounts(
            df, dict(zip(CONVERTED_COLUMNS, amounts, strict=True))
        )
    if report.offset_hours is not None:
        df = df.withColumn(
            LOCAL_LOADED_AT,
            timestamp_ntz_from_millis(col(RUNTIME), col(OFFSET_MINUTES)),
        )
    return df


def _select_report_columns(df: DataFrame, report: Report) -> DataFrame:
    return df.select(
        *(column for column in report.schema.names if column not in AUDIT_COLUMNS)
    )

"""Apply user-supplied repairs to rejected JSON rows and release the valid ones from quarantine."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from adweave.errors import SettingsError, TableStateError
from adweave.operators.columns import with_audit_columns, with_loader_columns
from adweave.operators.json_records import (
    VALIDATION_ERRORS,
    validate_records,
    get_valid_records,
)
from adweave.operators.keys import join_on
from adweave.plans.unify import resolve_rates, build_table_rows
from adweave.reports import RUNTIME, SOURCE, Encoding, Report
from adweave.settings import Run, Settings
from adweave.sinks import TargetSchema
from adweave.sinks.merging import upsert_latest
from adweave.sources import Warehouse
from adweave.storage import WorkFolder, create_work_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayResult:
    """Counts for a replay: raw rows `released` from and `remaining` in quarantine, and table `rows` written."""

    report: str
    released: int
    remaining: int
    rows: int


def replay_quarantine(
    warehouse: Warehouse,
    target: TargetSchema,
    report: Report,
    repairs: DataFrame,
    rates: DataFrame | None = None,
    settings: Settings = Settings(),
    run: Run | None = None,
) -> ReplayResult:
    """Upsert quarantined rows that are valid after repair into the report's table and remove them from quarantine.

    Repairs are matched to rows on `source_table`, runtime and all original JSON payloads. Each sets the
    record column `column_name` to `repaired_text`; if several target one column, the highest `repair_id`
    is used. Rows that are still invalid, or whose source is no longer listed, stay in quarantine unchanged.
    A released row never replaces a greater version. The table is written before the quarantine is
    updated, so an interrupted replay is safe to retry.
    """
    table = target.table(report)
    quarantine = target.quarantine(report).table
    rates = resolve_rates(rates, settings)
    sources = warehouse.sources(report, settings)
    if report.encoding is not Encoding.JSON:
        raise SettingsError(
            "Only JSON rows are quarantined, so a replay needs that encoding."
        )
    table.recover()
    quarantine.recover()
    if not table.exists():
        raise TableStateError(
            f"There is no table at {table.location.path} to replay into. Refresh it first."
        )

    with create_work_folder(warehouse.spark) as folder:
        quarantined = quarantine.read()
        enriched = quarantined.join(
            sources.tables.select(SOURCE, "brand", "store"), SOURCE, "left"
        )
        released, remaining = apply_repairs(enriched, repairs, report, folder)
        counts = released.count(), remaining.count()
        if sum(counts) != quarantined.count():
            raise TableStateError(
                f"Released and remaining rows {counts} do not add up to {quarantine.location.path}."
            )

        records = released.drop(quarantine.partition_by)
        rows_written = upsert_latest(
            table,
            with_audit_columns(build_table_rows(records, report, rates), run or Run()),
        )
        if counts[0]:
            quarantine.replace(remaining)
    log.info(
        "Released %d rows from %s; %d remain",
        counts[0],
        quarantine.location.path,
        counts[1],
    )
    return ReplayResult(report.name, *counts, rows_written)


def apply_repairs(
    rejected: DataFrame, repairs: DataFrame, report: Report, folder: WorkFolder
) -> tuple[DataFrame, DataFrame]:
    """Split rejected rows into successfully repaired typed records and the remaining rows in their original form.

    A null `brand` means the row's source is not listed, so the row is not released.
    """
    validated = folder.keep(
        validate_records(_apply_latest_repairs(rejected, repairs, report), report)
    )
    is_released = (
        col("is_repaired") & col(VALIDATION_ERRORS).isNull() & col("brand").isNotNull()
    )
    released = get_valid_records(validated.filter(is_released)).drop(
        "delivered", "is_repaired"
    )
    return released, validated.filter(~is_released).select("delivered.*")


def _apply_latest_repairs(
    rejected: DataFrame, repairs: DataFrame, report: Report
) -> DataFrame:
    """Apply each row's latest repairs, add an `is_repaired` flag, and keep the original row in `delivered`."""

    def get_latest_repair(record: str) -> Column:
        return F.max(
            when(col("column_name") == record, struct("repair_id", "repaired_text"))
        ).alias(record)

    def resolve_payload(record: str) -> Column:
        repair = col("repairs")[record]
        return when(repair.isNotNull(), repair["repaired_text"]).otherwise(col(record))

    join_keys = [SOURCE, RUNTIME, *report.records]
    applicable_repairs = with_loader_columns(repairs, report).filter(
        col("column_name").isin(*report.records)
    )
    repairs_by_row = applicable_repairs.groupBy(join_keys).agg(
        struct(*map(get_latest_repair, report.records)).alias("repairs")
    )
    joined = join_on(
        rejected.withColumn("delivered", struct("*")), repairs_by_row, join_keys, "left"
    )
    column_updates = {record: resolve_payload(record) for record in report.records} | {
        "is_repaired": col("repairs").isNotNull()
    }
    return joined.withColumns(column_updates).drop("repairs", VALIDATION_ERRORS)

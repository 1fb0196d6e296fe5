"""Build, refresh and backfill the unified tables."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweave.errors import NoSourcesError, SettingsError, TableStateError
from adweave.operators.columns import with_audit_columns
from adweave.operators.incremental import find_cutoff, loaded_since
from adweave.plans.repairs import apply_repairs
from adweave.plans.unify import (
    decode,
    resolve_rates,
    build_report_rows,
    build_table_rows,
)
from adweave.reports import RUNTIME, SOURCE, Encoding, Report
from adweave.settings import Run, Settings
from adweave.sinks import TargetSchema
from adweave.sinks.merging import upsert_latest
from adweave.sources.warehouse import SourceTables, Warehouse
from adweave.storage import create_work_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a run for one table.

    Attributes:
        report: The report's name.
        cutoff: The lower bound on the runtime of merged raw rows, or None if the run had no cutoff.
        rows: The number of rows inserted or replaced.
    """

    report: str
    cutoff: int | None
    rows: int


def refresh(
    warehouse: Warehouse,
    target: TargetSchema,
    rates: DataFrame | None = None,
    settings: Settings = Settings(),
    run: Run | None = None,
    repairs: Mapping[str, DataFrame] | None = None,
) -> list[RefreshResult]:
    """Refresh each enabled report's table, keeping one row per key.

    An initial load or full refresh builds the table from all raw rows. Otherwise, only loads within
    the lookback window are reprocessed and upserted. Tables of disabled reports are not modified.
    Missing sources and invalid settings raise an error before anything is written.

    Any interrupted write is completed first. If the current run is a retry of the interrupted run,
    no further work is done for that table.

    `repairs` maps JSON report names to repairs in the format accepted by `replay_quarantine`. Rows that
    are valid after repair are processed normally. Without `repairs`, a previously replayed row within
    the lookback window is rejected again and may be overwritten by an older version.
    """
    run, repairs = run or Run(), repairs or {}
    json_reports = [
        report.name
        for report in settings.enabled_reports()
        if report.encoding is Encoding.JSON
    ]
    if unsupported_reports := set(repairs).difference(json_reports):
        raise SettingsError(
            f"Repairs apply only to enabled reports in JSON encoding, not to {sorted(unsupported_reports)}."
        )
    rates = resolve_rates(rates, settings)
    inputs = [
        (report, warehouse.read(report, settings))
        for report in settings.enabled_reports()
    ]
    return [
        _refresh_table(report, raw, target, rates, settings, run, repairs)
        for report, raw in inputs
    ]


def export(
    warehouse: Warehouse,
    target: TargetSchema,
    rates: DataFrame | None = None,
    settings: Settings = Settings(),
    run: Run | None = None,
) -> list[RefreshResult]:
    """Rebuild each enabled report's table from the latest rows per source, including ties.

    The resulting table may contain duplicate keys, so `refresh` refuses to merge into it.
    """
    run = run or Run()
    rates = resolve_rates(rates, settings)
    inputs = [
        (report, warehouse.read(report, settings))
        for report in settings.enabled_reports()
    ]
    results = []
    for report, raw in inputs:
        table = target.table(report, keyed=False)
        table.recover()
        with _validate_and_quarantine(raw, report, target, run) as records:
            rows = with_audit_columns(build_report_rows(records, report, rates), run)
            results.append(RefreshResult(report.name, None, table.replace(rows)))
    return results


def backfill(
    warehouse: Warehouse,
    target: TargetSchema,
    rates: DataFrame | None = None,
    settings: Settings = Settings(),
    run: Run | None = None,
) -> list[RefreshResult]:
    """Upsert the full history of `settings.backfill_sources`, including loads outside the lookback window.

    No other sources are read, and an existing row is replaced only by a strictly greater version.
    Backfills are idempotent: a rerun, even after a crash, writes only the rows that are still missing.
    """
    run = run or Run()
    rates = resolve_rates(rates, settings)
    is_backfill_source = col(SOURCE).isin(list(settings.backfill_sources))
    matching_tables = (
        (warehouse.matching_tables(report, settings), report)
        for report in settings.enabled_reports()
    )
    report_sources = [
        sources
        for tables, report in matching_tables
        if (sources := SourceTables(tables.filter(is_backfill_source), report))
    ]
    if unknown_sources := set(settings.backfill_sources).difference(
        *(sources.names() for sources in report_sources)
    ):
        raise NoSourcesError(f"No enabled report reads {sorted(unknown_sources)}.")
    if missing_tables := [
        sources.report.name
        for sources in report_sources
        if not target.table(sources.report).exists()
    ]:
        raise TableStateError(
            f"There is no table for {missing_tables} to backfill. Refresh it first."
        )

    results = []
    for sources in report_sources:
        report, raw = sources.report, sources.consolidate(
            warehouse.scan(sources, settings)
        )
        with _validate_and_quarantine(raw, report, target, run) as records:
            rows = with_audit_columns(build_table_rows(records, report, rates), run)
            results.append(
                RefreshResult(
                    report.name, None, upsert_latest(target.table(report), rows)
                )
            )
    return results


def _refresh_table(
    report: Report,
    raw: DataFrame,
    target: TargetSchema,
    rates: DataFrame | None,
    settings: Settings,
    run: Run,
    repairs: Mapping[str, DataFrame],
) -> RefreshResult:
    table = target.table(report)
    recovered_write = table.recover()
    if recovered_write and recovered_write.get("run") == run.label:
        return RefreshResult(
            report.name, recovered_write["cutoff"], recovered_write["rows"]
        )

    if table.exists() and not settings.full_refresh:
        table.require_same_layout()
        cutoff = find_cutoff(table.read_greatest(RUNTIME), settings.lookback_days)
        raw = loaded_since(raw, cutoff)
        write = table.upsert
    else:
        cutoff, write = None, table.replace
    with _validate_and_quarantine(
        raw, report, target, run, repairs.get(report.name)
    ) as records:
        rows = with_audit_columns(build_table_rows(records, report, rates), run)
        result = RefreshResult(
            report.name, cutoff, write(rows, {"run": run.label, "cutoff": cutoff})
        )
    log.info(
        "Run %s wrote %d rows to %s (cutoff: %s)",
        run.id,
        result.rows,
        table.location.path,
        cutoff,
    )
    return result


@contextmanager
def _validate_and_quarantine(
    raw: DataFrame,
    report: Report,
    target: TargetSchema,
    run: Run,
    repairs: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the valid and repaired records and quarantine the rest. Use the result only inside the `with` block."""
    with create_work_folder(raw.sparkSession) as folder:
        records, rejected = decode(raw, report, folder)
        if repairs is not None:
            repaired, rejected = apply_repairs(rejected, repairs, report, folder)
            records = records.unionByName(repaired)
        if rejected is not None:
            target.quarantine(report).add_run(rejected, run.label)
        yield records

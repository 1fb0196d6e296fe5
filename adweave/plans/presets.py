"""Preset settings, runs and targets that the predefined queries pass to the jobs."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from adweave.reports import REPORT_NAMES, Encoding, Report
from adweave.settings import ReportSettings, Run, Settings
from adweave.sinks import TargetSchema
from adweave.storage import create_work_folder

FIRST_RUN = Run("run-1", datetime(2024, 4, 1, tzinfo=UTC))
NEXT_DAY_RUN = Run("next-day", datetime(2024, 4, 2, tzinfo=UTC))
SECOND_RUN = Run("run-2", datetime(2024, 6, 1, tzinfo=UTC))
MANUAL_RUN = Run(time=SECOND_RUN.time)
BACKFILL_RUN = Run("backfill", datetime(2024, 6, 2, tzinfo=UTC))
REPLAY_RUN = Run("replay", BACKFILL_RUN.time)
MONTHLY_RUNS = tuple(
    Run(f"monthly-{month}", datetime(2024, month, 1, tzinfo=UTC))
    for month in range(2, 7)
)

CATALOGS = {Encoding.TYPED: "lake", Encoding.JSON: "vault"}


def build_settings(
    report: Report, report_settings: ReportSettings = ReportSettings(), **kwargs: Any
) -> Settings:
    """Build settings that enable only `report` and use the source catalog for its encoding."""
    reports = dict.fromkeys(REPORT_NAMES, ReportSettings(enabled=False))
    reports[report.name] = report_settings
    return Settings(
        source_catalog=CATALOGS[report.encoding],
        encoding=report.encoding,
        reports=reports,
        **kwargs,
    )


def create_empty_target(spark: SparkSession) -> TargetSchema:
    """Create an empty target schema in a new folder on the cluster's shared storage."""
    return TargetSchema.under(spark, create_work_folder(spark).path)

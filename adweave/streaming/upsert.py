"""Streaming upserts of raw rows into a unified table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adweave.plans.unify import decode, resolve_rates, build_table_rows
from adweave.reports import Report
from adweave.settings import Settings
from adweave.sinks import TargetSchema
from adweave.sinks.merging import upsert_latest
from adweave.sources import Warehouse
from adweave.storage import create_work_folder
from adweave.streaming.inbox import start_foreach_batch


def start_upsert(
    raw_df: DataFrame,
    report: Report,
    warehouse: Warehouse,
    target: TargetSchema,
    read_rates: Callable[[], DataFrame | None] = lambda: None,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start upserting the latest version of each key into `target.live_table(report)`, regardless of arrival order.

    Each batch rediscovers the report's sources in `warehouse` and calls `read_rates`, so new tables and
    rates are picked up without a restart. JSON rows that fail validation go to the report's quarantine
    without stopping the stream or overwriting a valid version.
    """
    table = target.live_table(report)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        rates = resolve_rates(read_rates(), settings)
        with create_work_folder(batch_df.sparkSession) as work_folder:
            records_df, rejected_df = decode(
                warehouse.sources(report, settings).consolidate(batch_df),
                report,
                work_folder,
            )
            if rejected_df is not None:
                target.quarantine(report).add_batch(rejected_df, batch_label)
            upsert_latest(table, build_table_rows(records_df, report, rates))

    return start_foreach_batch(raw_df, table, process_batch, every=every)

"""Hourly row count and ingestion latency metrics for each source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_subtract
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from adweave.functions.datetimes import (
    calendar_day,
    epoch_millis,
    hour_start,
    month_start,
)
from adweave.operators.columns import with_loader_columns
from adweave.quality.loads import LATE_AFTER_MILLIS
from adweave.reports import LANDED_AT, RUNTIME, SOURCE, Report
from adweave.sinks import PartitionedTable, TargetSchema
from adweave.streaming.inbox import start_foreach_batch

MONITOR_SCHEMA = """
    month date, source_table string, window_start timestamp_ntz,
    row_count bigint, late_rows bigint, no_runtime_rows bigint, max_delay_ms bigint
"""


def load_monitor_table(target: TargetSchema, report: Report) -> PartitionedTable:
    """Return the table of metrics per source and hour. It is small, so it is partitioned by month."""
    schema = StructType.fromDDL(MONITOR_SCHEMA)
    key = ["month", "window_start", SOURCE]
    return PartitionedTable(
        target.location / f"{report.name}_arrivals",
        schema,
        key=key,
        partition_by="month",
    )


def aggregate_hourly_arrivals(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and fetch-to-landing latency by source and landing hour."""
    landed_ms = epoch_millis(col(LANDED_AT))
    runtime_ms = col(RUNTIME)
    return raw_df.groupBy(SOURCE, hour_start(col(LANDED_AT)).alias("window_start")).agg(
        count("*").alias("row_count"),
        count_if(runtime_ms < landed_ms - LATE_AFTER_MILLIS).alias("late_rows"),
        count_if(runtime_ms.isNull()).alias("no_runtime_rows"),
        F.max(try_subtract(landed_ms, runtime_ms)).alias("max_delay_ms"),
    )


def start_load_monitor(
    raw_df: DataFrame, report: Report, target: TargetSchema, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes `aggregate_hourly_arrivals(raw_df)` to `load_monitor_table(target, report)`.

    Streaming state holds one row per source and hour, regardless of input volume. Each batch
    upserts the hours it changed, so the latest hour is visible immediately.
    """
    table = load_monitor_table(target, report)

    def process_batch(updated_hours_df: DataFrame, _batch_label: str) -> None:
        table.recover()
        table.upsert(
            updated_hours_df.withColumn(
                "month", month_start(calendar_day(col("window_start")))
            )
        )

    hourly_df = aggregate_hourly_arrivals(with_loader_columns(raw_df, report))
    return start_foreach_batch(
        hourly_df, table, process_batch, every=every, output_mode="update"
    )

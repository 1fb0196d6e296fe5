"""Streaming daily totals in which restated rows replace their previous versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from adweave.analytics.stores import daily_totals
from adweave.functions.datetimes import month_start
from adweave.operators.versions import deduplicate_by_key
from adweave.plans.current import CAMPAIGN_DAY, campaign_fetches, cast_to_report_schema
from adweave.plans.unify import decode, flatten
from adweave.reports import CAMPAIGN
from adweave.settings import Settings
from adweave.sinks import PartitionedTable, Quarantine, TargetSchema
from adweave.sinks.merging import upsert_latest
from adweave.sources import Warehouse
from adweave.storage import create_work_folder
from adweave.streaming.inbox import start_foreach_batch

METRIC_COLUMNS = ("impressions", "clicks", "cost_micros", "conversions")
TOTALS_SCHEMA = """
    month date, date date, brand string, store string, currency_code string,
    campaign_count bigint, impressions bigint, clicks bigint, cost_micros bigint, conversions double
"""


def daily_totals_table(target: TargetSchema) -> PartitionedTable:
    """Return the table of totals per day, store and currency. It is small, so it is partitioned by month."""
    schema = StructType.fromDDL(TOTALS_SCHEMA)
    return PartitionedTable(
        target.location / "daily_totals",
        schema,
        cluster_by=["date"],
        partition_by="month",
    )


def daily_totals_quarantine(target: TargetSchema) -> Quarantine:
    """Return the quarantine for raw rows excluded from the totals."""
    return Quarantine(target.location / "daily_totals_quarantine", CAMPAIGN)


def start_daily_totals(
    raw_df: DataFrame,
    warehouse: Warehouse,
    target: TargetSchema,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates the current rows of a raw campaign stream into `daily_totals_table(target)`.

    Current rows are stored in a table next to the totals. Each batch upserts into it and recomputes the
    affected days, which also removes a row from its previous store or currency. Rows are tagged with the
    label of the batch that wrote them, so a batch replayed after a crash finds the same affected days.
    JSON rows that fail validation or have a non-numeric id go to `daily_totals_quarantine(target)`.
    """
    totals_table = daily_totals_table(target)
    report = settings.report(CAMPAIGN.name).with_numeric_ids()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with create_work_folder(batch_df.sparkSession) as work_folder:
            records_df, rejected_df = decode(
                warehouse.sources(report, settings).consolidate(batch_df),
                report,
                work_folder,
            )
            if rejected_df is not None:
                daily_totals_quarantine(target).add_batch(rejected_df, batch_label)
            fetches_df = campaign_fetches(
                cast_to_report_schema(flatten(records_df, report), CAMPAIGN)
            )
            latest_df = deduplicate_by_key(fetches_df, CAMPAIGN_DAY).withColumn(
                "_run_id", lit(batch_label)
            )
            current_table = PartitionedTable(
                target.location / "current_campaigns",
                latest_df.schema,
                key=CAMPAIGN_DAY,
            )
            upsert_latest(current_table, latest_df)
            upserted_df = current_table.read(
                current_table.partitions_of(fetches_df)
            ).filter(col("_run_id") == batch_label)
        _recompute_totals(
            totals_table, current_table, list(current_table.partitions_of(upserted_df))
        )

    return start_foreach_batch(raw_df, totals_table, process_batch, every=every)


def _recompute_totals(
    totals_table: PartitionedTable, current_table: PartitionedTable, days: list[date]
) -> None:
    """Recompute the totals for `days` from the current rows and overwrite the affected partitions."""
    totals_table.recover()
    if days:
        unchanged_df = totals_table.read({day.replace(day=1) for day in days}).filter(
            ~col("date").isin(days)
        )
        recomputed_df = daily_totals(
            current_table.read(days), METRIC_COLUMNS
        ).withColumn("month", month_start("date"))
        totals_table.replace_partitions(unchanged_df.unionByName(recomputed_df))

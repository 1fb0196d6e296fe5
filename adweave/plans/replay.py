"""Replay refreshes as of earlier points in time to test settings and failure recovery."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from adweave.functions.numbers import total
from adweave.operators.incremental import landed_before
from adweave.plans.refresh import RefreshResult, refresh
from adweave.settings import Run, Settings
from adweave.sinks import PartitionedTable, TargetSchema
from adweave.sinks.partitions import is_in_partitions
from adweave.sources.warehouse import SourceTables, Warehouse
from adweave.storage import Location


class WarehouseAsOf(Warehouse):
    """A point-in-time view of a warehouse containing only the rows that landed before `as_of`."""

    def __init__(self, warehouse: Warehouse, as_of: datetime) -> None:
        super().__init__(warehouse.spark)
        self._warehouse = warehouse
        self._moment = as_of

    def list_tables(self, catalog: str, schema: str) -> DataFrame:
        return self._warehouse.list_tables(catalog, schema)

    def scan(self, sources: SourceTables, settings: Settings) -> DataFrame:
        return self._warehouse.scan(sources, settings).filter(
            landed_before(self._moment)
        )


def replay_schedule(
    warehouse: Warehouse,
    target: TargetSchema,
    rates: DataFrame | None,
    settings: Settings,
    runs: Sequence[Run],
) -> DataFrame:
    """Run each refresh against the warehouse as of its run time and return the target's `run_log` table.

    One log row is appended per run and report, recording the cutoff, the number of keys inserted and
    replaced, and the table's row count and total clicks after the run.
    """
    log_location = target.location / "run_log"
    tables = {
        report.name: target.table(report) for report in settings.enabled_reports()
    }
    row_counts = {
        name: table.read().count() if table.exists() else 0
        for name, table in tables.items()
    }
    for run in runs:
        for result in refresh(
            WarehouseAsOf(warehouse, run.time), target, rates, settings, run
        ):
            row_count, clicks = (
                tables[result.report].read().agg(count("*"), total("clicks")).first()
            )
            inserted_count = row_count - row_counts[result.report]
            row_counts[result.report] = row_count
            run_metrics = {
                "cutoff": result.cutoff,
                "inserted_rows": inserted_count,
                "replaced_rows": result.rows - inserted_count,
                "target_rows": row_count,
                "target_clicks": clicks,
            }
            log_entry = warehouse.spark.range(1, numPartitions=1).select(
                lit(result.report).alias("report"),
                lit(run.time.date()).alias("run_date"),
                *(
                    lit(value).cast("long").alias(name)
                    for name, value in run_metrics.items()
                ),
            )
            log_entry.write.parquet(log_location.path, mode="append")
    return warehouse.spark.read.parquet(log_location.literal_path)


def rehearse_restart(
    warehouse: Warehouse,
    target: TargetSchema,
    rates: DataFrame | None,
    settings: Settings,
    run: Run,
) -> list[RefreshResult]:
    """Simulate a refresh failing mid-write, then restart it from the persisted state.

    The failure is the worst case for recovery: the latest date partitions, which would advance the
    cutoff, have been written, but the earlier ones have not.
    """
    try:
        return refresh(warehouse, _FailingTarget(target.location), rates, settings, run)
    except SimulatedWriteError:
        return refresh(warehouse, TargetSchema(target.location), rates, settings, run)


class SimulatedWriteError(Exception):
    """A write was stopped on purpose."""


class _FailingTable(PartitionedTable):
    def _staged_rows(self, staging_location: Location) -> DataFrame:
        df = super()._staged_rows(staging_location)
        partition_values = [
            value
            for (value,) in df.select(self.partition_by)
            .distinct()
            .orderBy(self.partition_by)
            .collect()
        ]
        return df.filter(
            is_in_partitions(
                col(self.partition_by), partition_values[len(partition_values) // 2 :]
            )
        )

    def _overwrite(self, df: DataFrame, whole_table: bool) -> None:
        super()._overwrite(df, whole_table)
        raise SimulatedWriteError(self.location.path)


class _FailingTarget(TargetSchema):
    table_class = _FailingTable

"""Streaming deduplication of rows redelivered by loader retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from adweave.functions.datetimes import date_from_millis
from adweave.operators.broadcasts import broadcast_if_small
from adweave.operators.keys import join_on
from adweave.reports import DATE, RUNTIME, SOURCE, Report
from adweave.sinks import PartitionedTable, TargetSchema
from adweave.sources.stacked import stacked_schema
from adweave.storage import create_work_folder
from adweave.streaming.inbox import start_foreach_batch

LOAD_DATE = "load_date"


def fetches_table(target: TargetSchema, report: Report) -> PartitionedTable:
    """Return the table of distinct (source, runtime, records) rows, partitioned by load date."""
    raw_schema = stacked_schema(report)
    load_key = [SOURCE, report.raw_loader_columns[RUNTIME]]
    schema = StructType(
        [
            StructField(LOAD_DATE, DATE),
            *(raw_schema[name] for name in (*load_key, *report.records)),
        ]
    )
    location = target.location / f"{report.name}_fetches"
    return PartitionedTable(
        location, schema, key=schema.names, cluster_by=load_key, partition_by=LOAD_DATE
    )


def start_dropping_redeliveries(
    raw_df: DataFrame, report: Report, target: TargetSchema, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates a raw stream and appends new rows to `fetches_table(target, report)`.

    Records are compared exactly, without parsing. A duplicate has the same source and runtime as the
    original, so it is compared only with existing rows from that load, however late it arrives. A batch
    replayed after a crash appends only the missing rows.
    """
    table = fetches_table(target, report)
    runtime_col = report.raw_loader_columns[RUNTIME]

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        with create_work_folder(batch_df.sparkSession) as work_folder:
            loads_df = work_folder.keep(
                batch_df.select(LOAD_DATE, SOURCE, runtime_col).distinct()
            )
            existing_df = join_on(
                table.read(table.partitions_of(loads_df)),
                broadcast_if_small(loads_df),
                loads_df.columns,
                "semi",
            )
            table.append(_get_new_rows(batch_df, existing_df))

    fetches_df = raw_df.withColumn(
        LOAD_DATE, date_from_millis(col(runtime_col))
    ).select(*table.schema.names)
    return start_foreach_batch(fetches_df, table, process_batch, every=every)


def _get_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows not in `existing_df`. Unlike `subtract`, this deduplicates map-side before one shuffle."""
    union_df = df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return (
        union_df.groupBy(*df.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

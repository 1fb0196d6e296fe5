"""Helpers for streaming incoming files and writing micro-batches to a target table."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweave.reports import Report
from adweave.sinks import PartitionedTable
from adweave.sources.stacked import stacked_schema


def read_inbox(
    spark: SparkSession, folder: str, report: Report, *, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw rows, including `source_table`, from Parquet files arriving in `folder`."""
    return (
        spark.readStream.schema(stacked_schema(report))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table: PartitionedTable,
    process_batch: Callable[[DataFrame, str], None],
    *,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch` with a unique label that is stable across retries.

    If `every` is a trigger interval such as '5 minutes', the query runs until stopped. Otherwise it
    processes the available data and terminates. The checkpoint is in `_checkpoints/<name>` next to `table`.
    """
    checkpoint = table.location.parent / f"_checkpoints/{table.location.name}"

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        process_batch(batch_df, f"stream-{stream_id}-batch-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_label
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint.path)

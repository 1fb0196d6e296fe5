"""Merge rows into a keyed table so that an older version never replaces a newer one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead, lit, row_number

from adweave.operators.keys import window_by_key
from adweave.operators.versions import build_dedup_order
from adweave.sinks.partitions import is_in_partitions
from adweave.sinks.table import PartitionedTable
from adweave.storage import create_work_folder


def upsert_latest(table: PartitionedTable, rows: DataFrame) -> int:
    """Upsert rows that have a new key or strictly outrank the stored row in dedup order, and return their count.

    `rows` must have unique keys. They are compared only with stored rows that have the same key. A partition
    is rewritten only if one of its rows is updated; insert-only partitions are appended to. Unchanged rows
    therefore cause no writes, and an interrupted merge is safe to retry.
    """
    table.recover()
    if not table.exists():
        return table.replace(rows)
    table.require_same_layout()
    with create_work_folder(rows.sparkSession) as work_folder:
        incoming_df = work_folder.keep(rows.select(*table.schema.names))
        upserts_df = work_folder.keep(
            _get_rows_to_upsert(incoming_df, table.read_rivals(incoming_df), table.key)
        )
        changes = (
            upserts_df.groupBy(table.partition_by)
            .agg(bool_or("_replaces"), F.count("*"))
            .collect()
        )
        for write, is_rewrite in ((table.upsert, True), (table.append, False)):
            if partitions := [
                partition
                for partition, has_updates, _ in changes
                if has_updates == is_rewrite
            ]:
                write(
                    upserts_df.filter(
                        is_in_partitions(col(table.partition_by), partitions)
                    )
                )
    return sum(count for _, _, count in changes)


def _get_rows_to_upsert(
    incoming_df: DataFrame, existing_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return incoming rows that outrank the existing row or have a new key. `_replaces` flags the updates."""
    combined_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
        existing_df.withColumn("_is_new", lit(False))
    )
    window = window_by_key(key).orderBy(
        *build_dedup_order(incoming_df.columns, key), "_is_new"
    )
    rank_columns = {
        "_place": row_number().over(window),
        "_replaces": lead("_is_new").over(window).isNotNull(),
    }
    return (
        combined_df.withColumns(rank_columns)
        .filter(col("_is_new") & (col("_place") == 1))
        .drop("_is_new", "_place")
    )

"""A partitioned, clustered Parquet table with crash recovery.

A new table is written once to a staging folder and moved into place when complete. Updates are harder:
Spark replaces partitions one at a time, so a failed write can leave some of them new, some old and
one missing. An update therefore takes three steps:

1. The full new contents of the affected partitions are staged next to the table and validated.
2. A small manifest marks the staged data as committed.
3. Spark overwrites the partitions from the staged copy.

Before step 2 the table is untouched. After it, step 3 can be retried until it succeeds, which is
what `recover` does. A table supports one writer at a time. Its `_layout.json` records the columns, key
and partition column that it was built with, and merges with a different layout are rejected.
"""

from __future__ import annotations

import json
import logging
import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat,
    count,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from adweave.errors import DuplicateKeyError, SettingsError, TableStateError
from adweave.functions.names import quote_identifier
from adweave.operators.broadcasts import is_broadcastable
from adweave.operators.keys import join_on, window_by_key
from adweave.operators.skew import ROWS_PER_TASK
from adweave.sinks.partitions import (
    Partition,
    partition_folder_name,
    encode_partition_value,
    assign_partitions_to_tasks,
    is_in_partitions,
    decode_partition_value_sql,
)
from adweave.storage import Location, WorkFolder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_SMALL_WRITE_TASKS = 32
MAX_ROWS_OF_SMALL_CHANGE = 250_000
# A write task sorts its rows uncompressed, at 10 to 30 times their size in Parquet.
ROWS_PER_WRITER = 500_000

_LAYOUT_FILE = "_layout.json"
_MANIFEST_FILE = "_manifest.json"
_PUBLISHED = "_published"
_METADATA_PREFIXES = (
    _LAYOUT_FILE,
    f".{_LAYOUT_FILE}",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)
_DUPLICATE_KEY_PREFIX = "repeated key "

Note = Mapping[str, Any]
PartitionSizes = Counter[Partition]


class PartitionedTable:
    """A partitioned Parquet table with a declared schema.

    Args:
        location: The table's folder. Changes are staged in `_staging/<name>` under its parent.
        schema: The table's columns, in the order in which `read` returns them.
        key: Unique key columns, with nulls treated as equal. Empty for a table without a key.
        cluster_by: Columns by which rows are sorted across and within the files of a partition.
        partition_by: The date, string or integer partition column. If it is not part of the key,
            rows can move between partitions, and a merge scans the keys of every partition.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        partition_by: str = "date",
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.schema = schema.toNullable()
        self.key = tuple(key)
        self.cluster_by = tuple(cluster_by)
        self.partition_by = partition_by
        self._staging = location.parent / f"_staging/{location.name}"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return self.location.has_entries()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Call again after each write, since files are replaced."""
        rows = (
            self._files(self.location).selectExpr(self.select_list())
            if self.location.exists()
            else self._no_rows()
        )
        return (
            rows
            if partitions is None
            else rows.filter(is_in_partitions(col(self.partition_by), partitions))
        )

    def select_list(self) -> list[str]:
        """Return SQL expressions that select the table's columns, decoding the partition value."""
        return [
            (
                decode_partition_value_sql(c)
                if c.name == self.partition_by
                else quote_identifier(c.name)
            )
            for c in self.schema
        ]

    def read_greatest(self, column: str) -> DataFrame:
        """Read a subset of the table that includes every row with the maximum value of `column`.

        The last partition provides a lower bound, which lets Parquet statistics skip most other data.
        """
        last_partition = max(
            self._stored_partitions(),
            key=lambda name: (not name.endswith("__"), name),
            default=None,
        )
        lower_bound = (
            last_partition
            and self._files(self.location / last_partition)
            .agg(F.max(column))
            .first()[0]
        )
        return (
            self.read()
            if lower_bound is None
            else self.read().filter(col(column) >= lower_bound)
        )

    def read_rivals(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows whose keys appear in `rows`.

        Even a large key set usually has few distinct clustering values, as in one source's history. Existing
        rows are prefiltered on those values so that the join does not shuffle the whole table. The values are
        broadcast as hashes, so a small change needs no broadcast size check.
        """
        sizes = self.partitions_of(rows) if self.partition_by in self.key else None
        existing_df = self.read(sizes)
        is_small = sizes is not None and sizes.total() <= MAX_ROWS_OF_SMALL_CHANGE
        cluster_keys = [
            column
            for column in self.key
            if column in self.cluster_by and column != self.partition_by
        ]
        if cluster_keys:
            cluster_hash = xxhash64(
                *(
                    col(column).cast(self.schema[column].dataType)
                    for column in cluster_keys
                )
            )
            hashes_df = rows.select(cluster_hash.alias("_cluster")).distinct()
            if is_small or is_broadcastable(hashes_df):
                existing_df = existing_df.join(
                    broadcast(hashes_df), cluster_hash == col("_cluster"), "semi"
                )
        return join_on(existing_df, rows.select(*self.key), self.key, "semi")

    def partitions_of(self, rows: DataFrame) -> PartitionSizes:
        """Count `rows` by partition value."""
        return Counter(dict(rows.groupBy(self.partition_by).count().collect()))

    def require_same_layout(self) -> None:
        """Raise unless the table is empty or was built with these columns, this key and this partition column."""
        if (self.location / _LAYOUT_FILE).exists():
            stored = json.loads((self.location / _LAYOUT_FILE).read_text())
            declared = self._layout()
            changed = [
                name
                for name in stored | declared
                if stored.get(name) != declared.get(name)
            ]
            differences = [
                f"its {name} is {stored.get(name, 'missing')}" for name in changed
            ]
        else:
            differences = ["its key is unknown"] if self._stored_partitions() else []
        if differences:
            raise TableStateError(
                f"{self.location.path} differs: {', '.join(differences)}. Rebuild it in full."
            )

    def replace(self, rows: DataFrame, note: Note | None = None) -> int:
        """Overwrite the whole table with `rows` and return the row count."""
        with self._change(whole_table=True) as staging_folder:
            rows = self._conformed(self._check_key(rows))
            if not self.location.exists():
                return self._create(rows, staging_folder)
            row_count = staging_folder.keep(rows).count()
            self._commit(
                staging_folder,
                whole_table=True,
                note={**(note or {}), "rows": row_count},
            )
        return row_count

    def upsert(self, rows: DataFrame, note: Note | None = None) -> int:
        """Upsert `rows` by key and return the number of rows inserted or updated.

        Only partitions that gain or lose a row are rewritten. Keys are never deleted.
        """
        if not self.key:
            raise SettingsError(f"{self.location.path} has no key to merge on.")
        with self._change(whole_table=False) as staging_folder:
            incoming_df = staging_folder.keep(self._conformed(self._check_key(rows)))
            sizes = self.partitions_of(incoming_df)
            if sizes:
                moved_from = self._partitions_left_by(incoming_df, sizes)
                existing_df = self.read([*sizes, *moved_from])
                retained_sizes = self.partitions_of(
                    staging_folder.keep(
                        self._not_replaced(
                            existing_df, incoming_df, sizes.total(), sizes
                        )
                    )
                )
                emptied = [
                    name
                    for partition, name in moved_from.items()
                    if partition not in retained_sizes
                ]
                note = {**(note or {}), "rows": sizes.total()}
                self._commit(
                    staging_folder,
                    whole_table=False,
                    note=note,
                    emptied=emptied,
                    sizes=sizes + retained_sizes,
                )
        return sizes.total()

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which may be derived from this table.

        The caller must ensure that keys are unique.
        """
        with self._change(whole_table=False) as staging_folder:
            staging_folder.keep(self._conformed(rows))
            self._commit(staging_folder, whole_table=False, note={})

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, whose keys must be new, without rewriting existing files.

        Appends are not staged. A crash can leave a partial append, but never loses existing rows.
        """
        self._require_writable(whole_table=False)
        self._record_layout(self.location)
        rebalanced_df = self._in_folders(self._conformed(rows)).hint(
            "rebalance", self.partition_by
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            self.partition_by, *self.cluster_by
        )
        self._writer(sorted_df).parquet(self.location.path, mode="append")

    def recover(self) -> Note | None:
        """Finish a committed but interrupted write and return its note, or None if there is nothing to recover.

        The staged copy belongs to the interrupted run, so it is marked as published and left in place.
        """
        staging_folder = self._interrupted_write()
        if staging_folder is None:
            return None
        log.warning(
            "Finishing an interrupted write to %s from %s",
            self.location.path,
            staging_folder.path,
        )
        manifest = json.loads((staging_folder / _MANIFEST_FILE).read_text())
        self._publish(staging_folder, manifest)
        (staging_folder / _PUBLISHED).write_text("")
        return manifest["note"]

    def _files(self, folder: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder.literal_path)

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _in_folders(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.partition_by, encode_partition_value(self.schema[self.partition_by])
        )

    def _layout(self) -> dict[str, Any]:
        columns = {
            f"column {column.name}": column.dataType.simpleString()
            for column in self.schema
        }
        return {
            "key": sorted(self.key),
            "partition column": self.partition_by,
            **columns,
        }

    def _record_layout(self, folder: Location) -> None:
        if not (folder / _LAYOUT_FILE).exists():
            (folder / _LAYOUT_FILE).write_text(json.dumps(self._layout()))

    def _stored_partitions(self) -> list[str]:
        """List the partition folders. Raise on unexpected entries so that a mistyped path cannot cause data loss."""
        names = [
            name
            for name in self.location.names()
            if not name.startswith(_METADATA_PREFIXES)
        ]
        unexpected = [
            name
            for name in names
            if not name.startswith(tuple(f"{column}=" for column in self.schema.names))
        ]
        if unexpected:
            raise TableStateError(
                f"Refusing to write to {self.location.path}: '{unexpected[0]}' is no part of the table."
            )
        return names

    def _check_key(self, rows: DataFrame) -> DataFrame:
        """Add a lazy assertion that fails on duplicate keys when `rows` is evaluated.

        Rows that `deduplicate_by_key` has partitioned by their `key_hash_column_name` are not shuffled again.
        """
        if not self.key:
            return rows
        encoded_key = F.hex(to_json(struct(*self.key), {"ignoreNullFields": "false"}))
        counted_df = rows.withColumn(
            "_copies", count("*").over(window_by_key(self.key, rows.columns))
        )
        return counted_df.filter(
            assert_true(
                col("_copies") == 1, concat(lit(_DUPLICATE_KEY_PREFIX), encoded_key)
            ).isNull()
        )

    def _not_replaced(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        incoming_count: int,
        incoming_sizes: PartitionSizes | None = None,
    ) -> DataFrame:
        """Return the existing rows whose keys are not in `incoming_df`.

        If there are too many keys to broadcast, both sides are range-partitioned by the table's sort order.
        A join would scatter the existing rows, which then compress far worse in this shuffle and the next.
        Within a range the partition column sorts last, keeping a product's daily rows and repeated names adjacent.
        If `incoming_sizes` is given and the partitions are small, the ranges are built without sampling.
        """
        keys_df = incoming_df.select(*self.key)
        if incoming_count <= MAX_ROWS_OF_SMALL_CHANGE:
            return join_on(existing_df, keys_df, self.key, "anti")
        sort_columns = [column for column in self._order() if column in self.key]
        combined_df = existing_df.unionByName(
            keys_df.withColumn("_incoming", lit(True)), allowMissingColumns=True
        )
        key_columns = sorted(
            sort_columns, key=lambda column: column == self.partition_by
        )
        if incoming_sizes and (
            sizes := self._sizes_if_small(existing_df, incoming_sizes)
        ):
            rows_per_task = sizes.total() / int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            repartitioned_df = assign_partitions_to_tasks(
                combined_df, self.partition_by, sizes, rows_per_task
            )
            window_columns = [*key_columns, "_task"]
        else:
            repartitioned_df = combined_df.repartitionByRange(*sort_columns)
            window_columns = key_columns
        match_count = count("_incoming").over(Window.partitionBy(*window_columns))
        return (
            repartitioned_df.withColumn("_rivals", match_count)
            .filter("_rivals = 0")
            .select(existing_df.columns)
        )

    def _sizes_if_small(
        self, existing_df: DataFrame, incoming_sizes: PartitionSizes
    ) -> PartitionSizes | None:
        """Return existing plus incoming row counts per partition, or None unless each can be merged in one task.

        A partition qualifies if it exceeds neither `ROWS_PER_TASK` nor the average row count per core. Counting
        the existing rows decodes no columns, whereas Spark's range sampling decodes all of them.
        """
        if (
            self.partition_by not in self.key
            or max(incoming_sizes.values()) > ROWS_PER_TASK
        ):
            return None
        sizes = incoming_sizes + self.partitions_of(existing_df)
        max_rows = min(
            ROWS_PER_TASK, sizes.total() / self.spark.sparkContext.defaultParallelism
        )
        return sizes if max(sizes.values()) <= max_rows else None

    def _partitions_left_by(
        self, incoming_df: DataFrame, target_partitions: Collection[Partition]
    ) -> dict[Partition, str]:
        """Map each partition that rows move out of, and that has no incoming rows, to its folder name."""
        if self.partition_by in self.key:
            return {}
        folders_df = self.read_rivals(incoming_df).select(
            self.partition_by, partition_folder_name(self.schema[self.partition_by])
        )
        return {
            partition: name
            for partition, name in folders_df.distinct().collect()
            if partition not in target_partitions
        }

    def _interrupted_write(self) -> Location | None:
        staging_folders = (self._staging / name for name in self._staging.names())
        return next(
            (
                s
                for s in staging_folders
                if (s / _MANIFEST_FILE).exists() and not (s / _PUBLISHED).exists()
            ),
            None,
        )

    def _require_writable(self, *, whole_table: bool) -> None:
        if self._interrupted_write():
            raise TableStateError(
                f"A write to {self.location.path} is unfinished. Call recover() first."
            )
        if whole_table:
            self._stored_partitions()
        else:
            self.require_same_layout()

    @contextmanager
    def _change(self, *, whole_table: bool) -> Iterator[WorkFolder]:
        """Yield a staging folder that is retained on exit only if it was committed but could not be published."""
        self._require_writable(whole_table=whole_table)
        staging_folder = WorkFolder(self._staging)
        try:
            yield staging_folder
        except (PySparkException, Py4JJavaError) as error:
            if not (
                match := re.search(f"{_DUPLICATE_KEY_PREFIX}([0-9A-F]+)", str(error))
            ):
                raise
            duplicate_key = json.loads(bytes.fromhex(match[1]))
            raise DuplicateKeyError(
                f"Keys for {self.location.path} are not unique, such as {duplicate_key}."
            ) from error
        finally:
            if not (staging_folder / _MANIFEST_FILE).exists():
                staging_folder.remove()

    def _create(self, rows: DataFrame, staging_folder: WorkFolder) -> int:
        """Create the table. Its size is unknown, so AQE picks the task count unless there are few shuffle partitions."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = (
            shuffle_partitions if shuffle_partitions <= MAX_SMALL_WRITE_TASKS else None
        )
        self._writer(self._clustered(rows, num_tasks, spark_partition_id())).parquet(
            staging_folder.path
        )
        row_count = self._files(staging_folder).count()
        self._record_layout(staging_folder)
        staging_folder.move_to(self.location)
        return row_count

    def _commit(
        self,
        staging_folder: WorkFolder,
        *,
        whole_table: bool,
        note: Note,
        emptied: Sequence[str] = (),
        sizes: PartitionSizes | None = None,
    ) -> None:
        manifest = {
            "whole_table": whole_table,
            "emptied": emptied,
            "layout": self._layout(),
            "note": note,
        }
        (staging_folder / _MANIFEST_FILE).write_text(json.dumps(manifest))
        self._publish(staging_folder, manifest, sizes)
        staging_folder.remove(_MANIFEST_FILE)

    def _publish(
        self,
        staging_folder: Location,
        manifest: Note,
        sizes: PartitionSizes | None = None,
    ) -> None:
        if manifest["layout"] != self._layout():
            raise TableStateError(
                f"Finish the write in {staging_folder.path} with the settings that it was started with."
            )
        rows = self._staged_rows(staging_folder)
        min_tasks = min(
            self.spark.sparkContext.defaultParallelism, MAX_SMALL_WRITE_TASKS
        )
        row_count = sizes.total() if sizes else rows.count()
        num_tasks = max(
            min_tasks,
            staging_folder.size() // TARGET_FILE_BYTES,
            math.ceil(row_count / ROWS_PER_WRITER),
        )
        self._overwrite(
            self._clustered(rows, num_tasks, col("_metadata.row_index"), sizes),
            manifest["whole_table"],
        )
        for name in manifest["emptied"]:
            self._no_rows().drop(self.partition_by).write.parquet(
                (self.location / name).path, mode="overwrite"
            )
        self._record_layout(self.location)

    def _staged_rows(self, staging_folder: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            staging_folder.literal_path, recursiveFileLookup=True
        )

    def _order(self) -> list[str]:
        return list(dict.fromkeys([self.partition_by, *self.cluster_by, *self.key]))

    def _clustered(
        self,
        rows: DataFrame,
        num_tasks: int | None,
        tiebreaker: Column,
        sizes: PartitionSizes | None = None,
    ) -> DataFrame:
        """Repartition the rows into balanced, sorted ranges so that a large day or campaign spans several files.

        Rows with equal clustering values are split by the rest of the key, or by `tiebreaker` if there is no key.
        Both are stable across task retries. Sampling the range bounds costs Spark an extra pass over the rows,
        which is skipped if the partition `sizes` are known and none exceeds the average row count per task.
        """
        sort_columns = self._order()
        if sizes and max(sizes.values()) <= (
            rows_per_task := sizes.total() / num_tasks
        ):
            repartitioned_df = assign_partitions_to_tasks(
                rows, self.partition_by, sizes, rows_per_task
            )
            return self._in_folders(
                repartitioned_df.drop("_task")
            ).sortWithinPartitions(*sort_columns)
        range_columns = sort_columns if self.key else [*sort_columns, "_origin"]
        rows = self._in_folders(rows.withColumn("_origin", tiebreaker))
        repartitioned_df = (
            rows.repartitionByRange(num_tasks, *range_columns)
            if num_tasks
            else rows.repartitionByRange(*range_columns)
        )
        return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)

    def _overwrite(self, rows: DataFrame, whole_table: bool) -> None:
        writer = self._writer(rows).option(
            "partitionOverwriteMode", "static" if whole_table else "dynamic"
        )
        writer.parquet(self.location.path, mode="overwrite")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer with the session's codec, defaulting to zstd as names and titles rarely repeat within a day."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return rows.write.partitionBy(self.partition_by).option("compression", codec)

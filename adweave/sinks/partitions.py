"""How a table's partition column is written into folder names, read back, and shared out among tasks."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, replace, url_encode, when
from pyspark.sql.types import StringType, StructField

from adweave.functions.names import quote_identifier

Partition = date | str | int | None

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def encode_partition_value(column: StructField) -> Column:
    """Encode a partition column for use in a folder name.

    Strings are URL-encoded, which leaves simple names unchanged. The two strings that Spark would read
    back as null are prefixed with '~', a character that the encoding never produces.
    """
    value = col(column.name)
    if column.dataType != StringType():
        return value
    return when(value.isin("", _NULL_FOLDER), concat(lit("~"), value)).otherwise(
        url_encode(value)
    )


def decode_partition_value_sql(column: StructField) -> str:
    """Return a SQL expression that reverses `encode_partition_value`."""
    name = quote_identifier(column.name)
    return (
        f"url_decode(replace({name}, '~')) AS {name}"
        if column.dataType == StringType()
        else name
    )


def partition_folder_name(column: StructField) -> Column:
    """Return the folder name that Spark uses for a row's partition."""
    encoded = encode_partition_value(column).cast("string")
    escaped = replace(replace(encoded, lit("%"), lit("%25")), lit("*"), lit("%2A"))
    return concat(lit(f"{column.name}="), coalesce(escaped, lit(_NULL_FOLDER)))


def is_in_partitions(value: Column, partitions: Collection[Partition]) -> Column:
    """Return a predicate that checks whether `value` is in `partitions`, which may include None."""
    matches_non_null = value.isin(
        [partition for partition in partitions if partition is not None]
    )
    return matches_non_null | value.isNull() if None in partitions else matches_non_null


def assign_partitions_to_tasks(
    rows: DataFrame, column: str, sizes: Mapping[Partition, int], share: float
) -> DataFrame:
    """Repartition `rows` by ranges of the partition `column` without sampling, and add the task ID as `_task`.

    `sizes` holds the row count per partition. Adjacent partitions are packed into tasks of up to `share` rows,
    and a larger partition gets its own task. Null sorts first, and Spark routes its null task ID to task 0.
    """
    upper_bounds, task_size = [], 0
    for partition in sorted(
        sizes, key=lambda partition: (partition is not None, partition)
    ):
        task_size += sizes[partition]
        if upper_bounds and task_size <= share:
            upper_bounds[-1] = partition
        else:
            upper_bounds.append(partition)
            task_size = sizes[partition]
    task_id = coalesce(
        *(when(col(column) <= bound, index) for index, bound in enumerate(upper_bounds))
    )
    return rows.withColumn("_task", task_id).repartitionById(len(upper_bounds), "_task")

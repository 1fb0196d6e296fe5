"""Row numbers and running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from adweave.operators.keys import join_on
from adweave.storage import materialize

_SLICE = "_slice"


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value_column: str,
) -> DataFrame:
    """Add each row's `position` in its group, the `running_total` of `value_column` and the `group_total`.

    A window over the group would sort it in a single task. Instead, the rows are range-partitioned. Each
    partition computes its own row numbers and sums, offset by the subtotals of the preceding partitions.
    `order_by` must have no ties within a group, and `value_column` must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )

    subtotals = partitioned_df.groupBy(*group_by, _SLICE).agg(
        count("*").alias("size"), F.sum(value_column).alias("subtotal")
    )
    offset_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    offsets = subtotals.select(
        *group_by,
        _SLICE,
        (F.sum("size").over(offset_window) - col("size")).alias("_rows_before"),
        (F.sum("subtotal").over(offset_window) - col("subtotal")).alias(
            "_total_before"
        ),
        F.sum("subtotal").over(Window.partitionBy(*group_by)).alias("group_total"),
    )

    local_window = (
        Window.partitionBy(_SLICE, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        "position": col("_rows_before") + row_number().over(local_window),
        "running_total": col("_total_before") + F.sum(value_column).over(local_window),
    }
    return (
        join_on(partitioned_df, offsets, [*group_by, _SLICE])
        .withColumns(running_columns)
        .drop(_SLICE, "_rows_before", "_total_before")
    )

"""Conversion of UTC timestamps to the time zone configured for each source table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adweave.functions.datetimes import add_time
from adweave.functions.numbers import zero_if_null
from adweave.operators.broadcasts import broadcast_if_small
from adweave.reports import SOURCE

MAX_OFFSET_HOURS = 24


def with_local_times(
    df: DataFrame, offsets: DataFrame | None, columns: Mapping[str, str]
) -> DataFrame:
    """Add `offset_minutes` and a local timestamp for each `output name: input column` entry in `columns`.

    `offsets` has one `offset_hours` per `source_table`. The offset defaults to 0 if the table is not
    listed, or if its offset is null or more than a day. If `offsets` is None, conversion is disabled
    and no timestamps are shifted.
    """
    if offsets is None:
        df = df.withColumn("offset_minutes", lit(0))
    else:
        hours = col("offset_hours")
        minutes = when(
            F.abs(hours) <= MAX_OFFSET_HOURS, F.round(hours * 60).cast("int")
        )
        lookup = broadcast_if_small(
            offsets.select(SOURCE, minutes.alias("offset_minutes"))
        )
        df = df.join(lookup, SOURCE, "left").withColumn(
            "offset_minutes", zero_if_null("offset_minutes")
        )
    local_times = {
        name: add_time(col(column), col("offset_minutes"), "MINUTE")
        for name, column in columns.items()
    }
    return df.withColumns(local_times)

"""Completeness and freshness checks for source loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lit,
    struct,
    try_subtract,
    when,
)

from adweave.functions.datetimes import MILLIS_PER_DAY, epoch_millis
from adweave.functions.numbers import total, totals
from adweave.operators.incremental import landed_before, lookback_cutoff
from adweave.reports import LANDED_AT, RUNTIME, SOURCE
from adweave.storage import materialize

LATE_AFTER_MILLIS = MILLIS_PER_DAY


def compute_freshness(tables: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the load count, lag, longest load gap and late row count for each source in `tables`.

    Lag is relative to the freshest source. Rows are pre-aggregated by load, so the per-source
    window processes only one row per load.
    """
    is_late = (
        col(RUNTIME) < epoch_millis(col(LANDED_AT), round_up=True) - LATE_AFTER_MILLIS
    )
    loads = raw.groupBy(SOURCE, RUNTIME).agg(
        count("*").alias("row_count"), count_if(is_late).alias("late_rows")
    )
    gap = try_subtract(
        RUNTIME, lag(RUNTIME).over(Window.partitionBy(SOURCE).orderBy(RUNTIME))
    )
    source_loads = (
        tables.select(SOURCE).join(loads, SOURCE, "left").withColumn("gap", gap)
    )
    source_stats = materialize(
        source_loads.groupBy(SOURCE).agg(
            count(RUNTIME).alias("load_count"),
            F.max(RUNTIME).alias("last_runtime"),
            F.max("gap").alias("longest_gap_ms"),
            *totals("row_count", "late_rows"),
            total(when(col(RUNTIME).isNull(), col("row_count"))).alias(
                "no_runtime_rows"
            ),
        )
    )
    lag_ms = try_subtract(
        source_stats.agg(F.max("last_runtime")).scalar(), "last_runtime"
    ).alias("behind_ms")
    count_columns = ("row_count", "late_rows", "no_runtime_rows")
    return source_stats.select(
        SOURCE, "load_count", "last_runtime", lag_ms, "longest_gap_ms", *count_columns
    )


def compare_lookbacks(
    tables: DataFrame, raw: DataFrame, last_run: datetime, lookbacks: Sequence[int]
) -> DataFrame:
    """Count the rows that the refresh after `last_run` would read and miss, per source and lookback in days.

    `raw` contains the rows of the sources in `tables`. A row is new if it landed after `last_run`.
    A new row is missed if its runtime is null or before the cutoff.
    """
    is_new = ~landed_before(last_run)
    cutoffs = (
        raw.filter(~is_new).agg(*(lookback_cutoff(days) for days in lookbacks)).first()
    )
    loads = raw.groupBy(SOURCE, RUNTIME).agg(
        count("*").alias("rows"), count_if(is_new).alias("new")
    )

    def aggregate_coverage(days: int, cutoff: int) -> Column:
        is_read = col(RUNTIME) >= cutoff
        return struct(
            lit(days).alias("lookback_days"),
            lit(cutoff).cast("long").alias("cutoff"),
            total(when(is_read, col("rows"))).alias("read_rows"),
            total("new").alias("new_rows"),
            total(when(is_read, 0).otherwise(col("new"))).alias("missed_rows"),
        )

    coverage = array(*map(aggregate_coverage, lookbacks, cutoffs)).alias("outcomes")
    by_source = (
        tables.select(SOURCE).join(loads, SOURCE, "left").groupBy(SOURCE).agg(coverage)
    )
    return by_source.select(SOURCE, inline("outcomes"))


def find_date_gaps(campaign_days: DataFrame) -> DataFrame:
    """Return the missing date ranges between each campaign's first and last date."""
    previous_date = lag("date").over(Window.partitionBy("campaign_id").orderBy("date"))
    gaps = (
        campaign_days.select("campaign_id", "date")
        .distinct()
        .select(
            "campaign_id",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            (datediff("date", previous_date) - 1).alias("missing_days"),
        )
    )
    return gaps.filter(col("missing_days") > 0)

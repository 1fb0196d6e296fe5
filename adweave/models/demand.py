"""Daily demand per brand, controlling for which campaigns were active."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from adweave.functions.numbers import totals
from adweave.operators.broadcasts import make_broadcaster
from adweave.storage import materialize


def demand_index(campaigns: DataFrame, *, sweeps: int = 10) -> DataFrame:
    """Fit clicks = campaign level x day index and return each brand's daily `demand_index`, normalised to mean 1.

    Each iteration fits the levels given the indexes, then the indexes given the levels. Rows are
    grouped by campaign once. Each iteration then broadcasts one index vector per brand and
    aggregates partial sums, so the large side is not shuffled again.
    """
    clicked = materialize(
        campaigns.filter(col("clicks") > 0).select(
            "brand", "campaign_id", "date", "clicks"
        )
    )
    day_slot = row_number().over(Window.partitionBy("brand").orderBy("date")) - 1
    daily_aggs = [count("*").alias("campaign_count"), F.sum("clicks").alias("clicks")]
    brand_days = materialize(
        clicked.groupBy("brand", "date").agg(*daily_aggs).withColumn("slot", day_slot)
    )
    maybe_broadcast = make_broadcaster(brand_days)

    with_slots = clicked.join(
        maybe_broadcast(brand_days.select("brand", "date", "slot")), ["brand", "date"]
    )
    schedule_aggs = [
        F.sum("clicks").alias("clicks"),
        collect_list("slot").alias("slots"),
    ]
    schedules = materialize(
        with_slots.groupBy("brand", "campaign_id").agg(*schedule_aggs)
    )

    index_vector = sort_array(collect_list(struct("slot", "index")))["index"].alias(
        "indexes"
    )
    exposure = aggregate(
        "slots", lit(0.0), lambda acc, slot: acc + col("indexes")[slot]
    )
    day_indexes = brand_days.withColumn("index", lit(1.0))
    for _ in range(sweeps):
        vectors = day_indexes.groupBy("brand").agg(index_vector)
        levels = schedules.join(maybe_broadcast(vectors), "brand").withColumn(
            "level", col("clicks") / exposure
        )
        level_sums = (
            levels.withColumn("slot", explode("slots"))
            .groupBy("brand", "slot")
            .agg(*totals("level"))
        )
        day_indexes = level_sums.join(
            maybe_broadcast(brand_days), ["brand", "slot"]
        ).withColumn("index", col("clicks") / col("level"))

    normalised_index = col("index") / avg("index").over(Window.partitionBy("brand"))
    return day_indexes.select(
        "brand",
        "date",
        "campaign_count",
        "clicks",
        normalised_index.alias("demand_index"),
    )

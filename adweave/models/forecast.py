"""Daily spend forecasts per campaign."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    explode,
    lit,
    log,
    sequence,
    struct,
    weekday,
)

from adweave.functions.numbers import zero_if_null
from adweave.operators.broadcasts import broadcast_if_small
from adweave.storage import materialize

# A campaign is active if it had spend within this many days before the forecast starts.
ACTIVE_LOOKBACK_DAYS = 7
# Prior strength for weekday effects: the number of zero-effect pseudo-observations that shrink them towards 0.
WEEKDAY_PRIOR_DAYS = 20


def forecast_spend(
    campaigns: DataFrame, start: date, *, days: int = 14, half_life_days: float = 14.0
) -> DataFrame:
    """Forecast each active campaign's spend for `days` days from `start`, with actuals where available.

    Log spend is modelled as a campaign level plus a per-brand weekday effect. The level is an
    exponentially weighted mean of past log spend, net of weekday effects, with a half-life of
    `half_life_days`. Forecasts use only data dated before `start`.
    """
    spend = materialize(
        campaigns.filter(col("cost_micros") > 0).select(
            "campaign_id", "brand", "date", "cost_micros"
        )
    )
    weekday_stats = materialize(
        _aggregate_by_weekday(spend.filter(col("date") < start), start, half_life_days)
    )

    residual_sum = F.sum(col("log_cost") - col("days") * col("campaign_mean"))
    shrunk_effect = (residual_sum / (F.sum("days") + WEEKDAY_PRIOR_DAYS)).alias(
        "effect"
    )
    effects = broadcast_if_small(
        weekday_stats.groupBy("brand", "weekday").agg(shrunk_effect)
    )

    level = F.sum(col("weighted_log_cost") - col("weight") * col("effect")) / F.sum(
        "weight"
    )
    active_stats = weekday_stats.filter(
        col("last_date") >= start - timedelta(days=ACTIVE_LOOKBACK_DAYS)
    )
    levels = (
        active_stats.join(effects, ["brand", "weekday"])
        .groupBy("campaign_id", "brand")
        .agg(level.alias("level"))
    )

    horizon = explode(sequence(lit(start), lit(start + timedelta(days=days - 1))))
    future = levels.withColumn("date", horizon).withColumn("weekday", weekday("date"))
    forecasts = future.join(effects, ["brand", "weekday"], "left").select(
        "campaign_id",
        "date",
        exp(col("level") + zero_if_null("effect")).alias("forecast_cost_micros"),
    )
    actuals = (
        spend.filter(col("date") >= start)
        .withColumnRenamed("cost_micros", "actual_cost_micros")
        .drop("brand")
    )
    return forecasts.join(actuals, ["campaign_id", "date"], "left")


def _aggregate_by_weekday(
    history: DataFrame, start: date, half_life_days: float
) -> DataFrame:
    """Aggregate the history into the model's sufficient statistics, one row per campaign and weekday."""
    log_cost = log("cost_micros")
    weight = F.pow(0.5, datediff(lit(start), "date") / half_life_days)
    weekday_stats = history.groupBy(
        "campaign_id", weekday("date").alias("weekday")
    ).agg(
        count("*").alias("days"),
        F.sum(log_cost).alias("log_cost"),
        F.sum(weight).alias("weight"),
        F.sum(weight * log_cost).alias("weighted_log_cost"),
        F.max(struct(col("date").alias("last_date"), "brand")).alias("latest"),
    )
    campaign_window = Window.partitionBy("campaign_id")
    campaign_aggs = {
        "campaign_mean": F.sum("log_cost").over(campaign_window)
        / F.sum("days").over(campaign_window),
        "latest": F.max("latest").over(campaign_window),
    }
    return (
        weekday_stats.withColumns(campaign_aggs).select("*", "latest.*").drop("latest")
    )

"""Nowcasting of a day's final conversions from its first fetch."""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    max_by,
    min_by,
    rint,
    struct,
    when,
)

from adweave.history.restatements import age_days
from adweave.operators.broadcasts import make_broadcaster
from adweave.operators.keys import join_on
from adweave.plans.current import CAMPAIGN_DAY
from adweave.reports import RUNTIME
from adweave.storage import materialize

# Growth factors are binned on a log scale, so every bin is about 0.5% wide.
BINS_PER_LOG_UNIT = 200
# Grouping hierarchy for first fetches, from coarse to fine. Each column is paired with the prior weight,
# in examples, of its parent group's estimate. Age bands are power-of-two buckets.
GROUPING_LEVELS = (
    ("everything", 0),
    ("age_band", 2),
    ("age", 10),
    ("channel_type", 200),
)


def nowcast_conversions(versions: DataFrame, start: date) -> DataFrame:
    """Predict the conversions that the last fetch will report for each campaign day on or after `start`.

    First-fetch conversions are multiplied by the growth factor observed before `start` for first
    fetches of the same age and channel. Groups with fewer examples are shrunk more strongly towards
    their parent groups. With no training examples, the growth factor is 1.
    """
    campaign_days = materialize(
        _get_first_and_last_fetches(versions).dropna(subset="first_conversions")
    )
    examples = campaign_days.filter(
        (col("date") < start) & (col("first_conversions") > 0)
    ).dropna(subset="last_conversions")
    histogram = materialize(_build_growth_histogram(examples))

    scored = campaign_days.filter(col("date") >= start)
    growth = lit(1.0)
    group_cols = []
    maybe_broadcast = make_broadcaster(histogram)
    for column, prior_examples in GROUPING_LEVELS:
        group_cols.append(column)
        scored = join_on(
            scored.withColumn("prior", growth),
            maybe_broadcast(_compute_weighted_median_growth(histogram, group_cols)),
            group_cols,
            "left",
        )
        group_weight = col("examples") / (col("examples") + prior_examples)
        shrunk_growth = coalesce(
            group_weight * col("median") + (1 - group_weight) * col("prior"), "prior"
        )
        scored = scored.withColumn("growth", shrunk_growth).drop("examples", "median")
        growth = col("growth")
    predicted = _clamp_finite_non_negative(
        _clamp_finite_non_negative(col("first_conversions")) * growth
    ).alias("predicted_conversions")
    return scored.select(
        *CAMPAIGN_DAY, "first_conversions", predicted, "last_conversions"
    )


def _get_first_and_last_fetches(versions: DataFrame) -> DataFrame:
    age = greatest(age_days(), lit(0))
    group_cols = [
        lit(True).alias("everything"),
        floor(log2(age + 1)).alias("age_band"),
        age.alias("age"),
    ]
    first = min_by(
        struct(
            col("conversions").alias("first_conversions"), "channel_type", *group_cols
        ),
        RUNTIME,
    )
    last = when(count("*") > 1, max_by("conversions", RUNTIME))
    campaign_days = versions.groupBy(*CAMPAIGN_DAY).agg(
        first.alias("first"), last.alias("last_conversions")
    )
    return campaign_days.select(*CAMPAIGN_DAY, "first.*", "last_conversions")


def _build_growth_histogram(examples: DataFrame) -> DataFrame:
    """Count `examples` and sum first-fetch conversions as `weight`, per finest-grained group and `growth` bin."""
    bin_index = rint(
        log(col("last_conversions") / col("first_conversions")) * BINS_PER_LOG_UNIT
    )
    growth = _clamp_finite_non_negative(exp(bin_index / BINS_PER_LOG_UNIT)).alias(
        "growth"
    )
    bins = examples.groupBy(*(column for column, _ in GROUPING_LEVELS), growth)
    return bins.agg(
        count("*").alias("examples"), F.sum("first_conversions").alias("weight")
    )


def _compute_weighted_median_growth(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's median growth weighted by first-fetch conversions, which minimises absolute error."""
    window = Window.partitionBy(*group_cols)
    # The tolerance keeps floating-point summation order from deciding an exact tie.
    is_past_half = F.sum("weight").over(window.orderBy("growth")) >= (
        0.5 - 1e-9
    ) * F.sum("weight").over(window)
    candidates = histogram.withColumn("upper", when(is_past_half, col("growth")))
    return candidates.groupBy(*group_cols).agg(
        F.min("upper").alias("median"), F.sum("examples").alias("examples")
    )


def _clamp_finite_non_negative(value: Column) -> Column:
    """Clamp a value to the finite, non-negative range. Null becomes 0."""
    return least(greatest(value, lit(0.0)), lit(sys.float_info.max))

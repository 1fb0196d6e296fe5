"""Spend response curves and budget optimisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    try_divide,
)

from adweave.functions.numbers import clamp, from_micros
from adweave.operators.broadcasts import make_broadcaster
from adweave.storage import materialize

ACCOUNT_KEY = ["brand", "store", "currency_code"]

# Outside this range, a curve is either too flat to optimise or has no diminishing returns.
MIN_ELASTICITY, MAX_ELASTICITY = 0.01, 0.99
# Five passes of a 64-way search narrow the interval to about 1e-9 of its initial width.
SEARCH_PASSES, SEARCH_STEPS = 5, 64


def fit_response_curves(campaigns: DataFrame, *, min_days: int = 10) -> DataFrame:
    """Fit an OLS regression of ln(clicks) on ln(cost) per campaign, using days where both are positive.

    The slope is the `elasticity`: the percentage change in clicks for a 1% increase in spend.
    Campaigns with fewer than `min_days` such days, or with constant clicks or cost, are excluded.
    """
    active = campaigns.filter((col("clicks") > 0) & (col("cost_micros") > 0)).dropna(
        subset="currency_code"
    )
    cost = from_micros(col("cost_micros"))
    regression_cols = (log("clicks"), log(cost))
    stats = active.groupBy(*ACCOUNT_KEY, "campaign_id").agg(
        count("*").alias("day_count"),
        avg(cost).alias("mean_cost"),
        regr_sxy(*regression_cols).alias("sxy"),
        regr_sxx(*regression_cols).alias("sxx"),
        regr_syy(*regression_cols).alias("syy"),
        regr_avgx(*regression_cols).alias("mean_x"),
        regr_avgy(*regression_cols).alias("mean_y"),
        (
            (F.min("clicks") < F.max("clicks"))
            & (F.min("cost_micros") < F.max("cost_micros"))
        ).alias("varies"),
    )
    slope = try_divide("sxy", "sxx")
    return stats.filter((col("day_count") >= min_days) & col("varies")).select(
        *ACCOUNT_KEY,
        *("campaign_id", "day_count", "mean_cost"),
        slope.alias("elasticity"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        least(slope * try_divide("sxy", "syy"), lit(1.0)).alias("r_squared"),
    )


def optimize_budgets(
    curves: DataFrame, *, min_factor: float = 0.5, max_factor: float = 2.0
) -> DataFrame:
    """Allocate each store's daily spend across its campaigns to maximise expected clicks.

    Each budget is bounded by `min_factor` and `max_factor` times the campaign's mean cost. At the
    optimum, all campaigns that are not at a bound have the same marginal return. The search for that
    value runs for all stores in parallel, with one aggregation per pass, so a store's campaigns
    never have to be collected on a single node.
    """
    elasticity = col("elasticity")
    mean_cost = col("mean_cost")
    log_return = col("intercept") + log(elasticity) + (elasticity - 1) * log(mean_cost)
    eligible_curves = curves.filter(
        (elasticity > MIN_ELASTICITY) & (elasticity < MAX_ELASTICITY)
    )
    campaigns = materialize(eligible_curves.withColumn("log_return", log_return))

    def budget_at(target_log_return: Column) -> Column:
        """Return the budget at which the log marginal return equals `target_log_return`, clamped to its bounds."""
        factor = exp((col("log_return") - target_log_return) / (1 - elasticity))
        return mean_cost * clamp(factor, min_factor, max_factor)

    lower_bound = F.min("log_return")
    upper_bound = F.max("log_return")
    intervals = campaigns.groupBy(*ACCOUNT_KEY).agg(
        lower_bound.alias("low"), (upper_bound - lower_bound).alias("width")
    )
    interval_cols = intervals.columns
    maybe_broadcast = make_broadcaster(intervals)

    low = col("low")
    step = col("width") / SEARCH_STEPS
    trial_steps = explode(sequence(lit(1), lit(SEARCH_STEPS - 1)))
    is_over_budget = (
        F.sum(budget_at(low + step * col("steps")) - mean_cost) > 0
    ).alias("overspends")
    for _ in range(SEARCH_PASSES):
        trials = campaigns.join(maybe_broadcast(intervals), ACCOUNT_KEY).withColumn(
            "steps", trial_steps
        )
        trial_results = trials.groupBy(*interval_cols, "steps").agg(is_over_budget)
        overspend_counts = trial_results.groupBy(*interval_cols).agg(
            count_if("overspends").alias("steps")
        )
        intervals = overspend_counts.select(
            *ACCOUNT_KEY, (low + step * col("steps")).alias("low"), step.alias("width")
        )

    # Interpolate between the budgets at the final interval's endpoints so they sum exactly to the store's spend.
    upper_budget = budget_at(low)
    lower_budget = budget_at(low + col("width"))
    weight = clamp(
        try_divide(F.sum(mean_cost - lower_budget), F.sum(upper_budget - lower_budget)),
        0.0,
        1.0,
    )
    weights = (
        campaigns.join(maybe_broadcast(intervals), ACCOUNT_KEY)
        .groupBy(*interval_cols)
        .agg(weight.alias("blend"))
    )
    budgets = campaigns.join(maybe_broadcast(weights), ACCOUNT_KEY).withColumn(
        "budget", lower_budget + col("blend") * (upper_budget - lower_budget)
    )
    expected_clicks = (exp("intercept") * F.pow("budget", elasticity)).alias(
        "expected_clicks"
    )
    return budgets.select(
        *ACCOUNT_KEY, "campaign_id", "mean_cost", "budget", expected_clicks
    )

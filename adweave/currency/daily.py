"""Conversion to a base currency using direct daily quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_and,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from adweave.functions.datetimes import month_start
from adweave.functions.numbers import from_micros, is_positive, zero_if_null, totals
from adweave.operators.broadcasts import broadcast_if_small
from adweave.storage import materialize

CURRENCY_DAY_KEY = ["date", "currency_code"]


def get_daily_rates(rates: DataFrame, base: str) -> DataFrame:
    """Return the highest valid quote from `base` as the `rate` for each `date` and `currency_code`."""
    quotes = rates.dropna(subset=["date", "to_currency_code"])
    valid_quotes = quotes.filter(
        (col("from_currency_code") == base) & is_positive(col("value"))
    )
    by_currency_day = valid_quotes.groupBy(
        "date", col("to_currency_code").alias("currency_code")
    )
    return by_currency_day.agg(F.max("value").alias("rate"))


def with_last_known_rate(df: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Add the latest `rate` and `rate_date` for each row's currency on or before its date (an as-of join).

    Rows in `base` get a rate of 1 on their own date. Gaps are forward-filled in the rate table, so
    `df` only needs lookup joins and is never sorted by currency.
    """
    next_quote = lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    quotes = (
        get_daily_rates(rates, base)
        .withColumnRenamed("date", "rate_date")
        .withColumn("next_quote", next_quote)
    )
    quotes = materialize(quotes).withColumn("quote", struct("rate_date", "rate"))

    effective_dates = explode(sequence("rate_date", date_sub("next_quote", 1))).alias(
        "date"
    )
    historical = quotes.filter(col("next_quote").isNotNull()).select(
        "currency_code", effective_dates, "quote"
    )
    latest = quotes.filter(col("next_quote").isNull()).select(
        "currency_code", col("quote").alias("latest")
    )

    quote = (
        when(
            col("currency_code") == base,
            struct(col("date").alias("rate_date"), lit(1.0).alias("rate")),
        )
        .when(col("latest.rate_date") <= col("date"), col("latest"))
        .otherwise(col("quote"))
    )
    joined = df.join(broadcast_if_small(historical), CURRENCY_DAY_KEY, "left")
    joined = joined.join(broadcast_if_small(latest), "currency_code", "left")
    return joined.withColumn("quote", quote).select(*df.columns, "quote.*")


def compute_constant_currency_spend(
    campaigns: DataFrame, rates: DataFrame, base: str
) -> DataFrame:
    """Compute each store's monthly `cost` in `base` at last known rates and `constant_cost` at prior-month rates.

    The prior-month rate is the mean over the days on which the currency was quoted. Rows without a
    cost or a known rate are excluded.
    """
    group_keys = ["brand", "store", "currency_code"]
    daily_spend = campaigns.groupBy(*group_keys, "date").agg(
        F.sum("cost_micros").alias("cost_micros")
    )
    with_rates = with_last_known_rate(daily_spend, rates, base).dropna(
        subset=["cost_micros", "rate"]
    )
    monthly_spend = with_rates.groupBy(
        *group_keys, month_start("date").alias("month")
    ).agg(
        *totals("cost_micros"),
        F.sum(from_micros(col("cost_micros")) / col("rate")).alias("cost"),
    )

    next_month = add_months(month_start("date"), 1).alias("month")
    mean_rates = (
        get_daily_rates(rates, base)
        .groupBy("currency_code", next_month)
        .agg(avg("rate").alias("mean_rate"))
    )
    previous_rate = when(col("currency_code") == base, 1.0).otherwise(col("mean_rate"))
    return monthly_spend.join(mean_rates, ["currency_code", "month"], "left").select(
        *monthly_spend.columns,
        previous_rate.alias("previous_rate"),
        (from_micros(col("cost_micros")) / previous_rate).alias("constant_cost"),
    )


def coverage(campaigns: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Report whether each date and currency with spend joins to exactly one valid exchange rate."""
    spend = campaigns.dropna(subset="currency_code").groupBy(*CURRENCY_DAY_KEY)
    is_valid = col("from_currency_code").isNotNull() & is_positive(col("value"))
    quotes = rates.groupBy("date", col("to_currency_code").alias("currency_code")).agg(
        count("*").alias("rate_rows"), bool_and(is_valid).alias("usable")
    )
    status = (
        when(col("rate_rows") > 1, "ambiguous")
        .when(
            col("rate_rows").isNull(),
            when(col("currency_code") == base, "base").otherwise("missing"),
        )
        .when(col("usable"), "ok")
        .otherwise("unusable")
    )
    joined = spend.agg(count("*").alias("campaign_count"), *totals("cost_micros")).join(
        quotes, CURRENCY_DAY_KEY, "left"
    )
    return joined.select(
        *CURRENCY_DAY_KEY,
        status.alias("status"),
        zero_if_null("rate_rows").alias("rate_rows"),
        "campaign_count",
        "cost_micros",
    )

"""Attaching the day's exchange rate to report rows, and converting amounts with it.

A rate table has `date`, `from_currency_code` (the base), `to_currency_code` (the local currency)
and `value`, the local units per base unit.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from adweave.functions.datetimes import calendar_day
from adweave.operators.broadcasts import broadcast_if_small

RATE_TABLE_COLUMNS = ("date", "from_currency_code", "to_currency_code", "value")
RATE = "exchange_currency_rate"
RATE_CODE = "exchange_currency_code"


def join_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join `rates` on `date` and `currency_code`, adding `from_currency_code` and `value`.

    Each row appears once per matching rate, or once with nulls if there is no match.
    """
    rate_lookup = rates.select(
        calendar_day(col("date")).alias("date"),
        col("to_currency_code").alias("currency_code"),
        "from_currency_code",
        col("value").cast("double"),
    )
    return df.join(broadcast_if_small(rate_lookup), ["date", "currency_code"], "left")


def attach_rates(df: DataFrame, rates: DataFrame | None) -> DataFrame:
    """Add the exchange rate and the code of the currency into which it converts.

    Each falls back on its own: the rate to 1 and the code to the row's currency. Without a rate
    table, conversion is off: the rate is 1 and the code is null.
    """
    if rates is None:
        return df.withColumns({RATE: lit(1.0), RATE_CODE: lit(None).cast("string")})
    rate_columns = {
        RATE: coalesce("value", lit(1.0)),
        RATE_CODE: coalesce("from_currency_code", "currency_code"),
    }
    return (
        join_rates(df, rates)
        .withColumns(rate_columns)
        .drop("from_currency_code", "value")
    )


def deduplicate_daily_rates(rates: DataFrame) -> DataFrame:
    """Keep one rate per date and local currency: the maximum by base currency code, then rate, after defaults."""
    rate_struct = struct(
        coalesce("from_currency_code", "to_currency_code").alias("from_currency_code"),
        coalesce("value", lit(1.0)).alias("value"),
    )
    grouped_rates = rates.groupBy(
        calendar_day(col("date")).alias("date"), "to_currency_code"
    )
    return grouped_rates.agg(F.max(rate_struct).alias("rate")).select(
        "date", "to_currency_code", "rate.*"
    )


def with_converted_amounts(
    df: DataFrame, amounts: Mapping[str, Column], *, divide: bool = True
) -> DataFrame:
    """Add a column for each entry in `amounts`, converted from local currency using the attached rate.

    A rate of 0 yields null. Pass `divide=False` for a feed that quotes base units per local unit.
    """
    rate = nullif(col(RATE), lit(0.0))
    return df.withColumns(
        {
            name: amount / rate if divide else amount * rate
            for name, amount in amounts.items()
        }
    )

"""Date and time expressions that do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    date_part,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    timestamp_millis,
    trunc,
    try_add,
    typeof,
    unix_date,
    when,
)

MILLIS_PER_DAY = 86_400_000
TIME_UNITS = (
    "MICROSECOND",
    "MILLISECOND",
    "SECOND",
    "MINUTE",
    "HOUR",
    "DAY",
    "WEEK",
    "MONTH",
    "QUARTER",
    "YEAR",
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return when(
        millis.between(_FIRST_MILLI, _LAST_MILLI), timestamp_millis(millis.cast("long"))
    )


def timestamp_ntz_from_millis(millis: Column, offset_minutes: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ `offset_minutes` ahead of UTC.

    Returns null if either the UTC or the local time is outside the years 1 to 9999.
    """
    local_millis = try_add(millis, offset_minutes.cast("long") * 60_000)
    in_range = millis.between(_FIRST_MILLI, _LAST_MILLI) & local_millis.between(
        _FIRST_MILLI, _LAST_MILLI
    )
    return when(
        in_range,
        add_time(utc_timestamp_ntz(datetime(1970, 1, 1)), local_millis, "MILLISECOND"),
    )


def date_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside the years 1 to 9999."""
    return when(
        millis.between(_FIRST_MILLI, _LAST_MILLI),
        date_from_unix_date(epoch_day(millis).cast("int")),
    )


def epoch_day(millis: Column) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01 UTC, rounding down."""
    return floor(millis / MILLIS_PER_DAY)


def epoch_millis(wall_clock: Column, *, round_up: bool = False) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds."""
    midnight_millis = unix_date(wall_clock.cast("date")).cast("long") * MILLIS_PER_DAY
    minutes = hour(wall_clock) * 60 + minute(wall_clock)
    millis = date_part(lit("SECOND"), wall_clock) * 1000
    return (
        midnight_millis
        + minutes * 60_000
        + (ceil(millis) if round_up else floor(millis)).cast("long")
    )


def utc_timestamp_ntz(dt: datetime) -> Column:
    """Return `dt` in UTC as a TIMESTAMP_NTZ literal. Naive datetimes are used unchanged."""
    naive = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return lit(naive.isoformat()).cast("timestamp_ntz")


def add_time(wall_clock: Column, amount: Column | int, unit: str) -> Column:
    """Add a signed `amount` of `unit`, one of `TIME_UNITS`, to a TIMESTAMP_NTZ.

    Months, quarters and years preserve the day of the month, clamping to the last day of a shorter month.
    """
    if unit.upper() not in TIME_UNITS:
        raise ValueError(
            f"Unknown time unit {unit!r}; choose from {', '.join(TIME_UNITS)}."
        )
    return timestamp_add(unit.upper(), lit(amount), wall_clock)


def hour_start(wall_clock: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return add_time(
        wall_clock.cast("date").cast("timestamp_ntz"), hour(wall_clock), "HOUR"
    )


def calendar_day(value: Column) -> Column:
    """Cast a date, yyyy-MM-dd string or TIMESTAMP_NTZ to a date; null if the value is invalid."""
    return when(
        (typeof(value) != "string") | value.cast("string").rlike(_ISO_DATE_PATTERN),
        value.try_cast("date"),
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing `date`."""
    return trunc(date, "month")

"""Numeric helpers for metrics and amounts that may be null, zero or non-finite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

MICROS_PER_UNIT = 1_000_000


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def is_positive(value: Column) -> Column:
    """Check whether `value` is finite and greater than 0. Null input returns false."""
    return coalesce(finite(value) > 0, lit(False))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the given bounds. Null input returns the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def totals(*columns: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column name."""
    return [total(column).alias(column) for column in columns]


def from_micros(micros: Column) -> Column:
    """Convert an amount from micros to currency units."""
    return micros / MICROS_PER_UNIT

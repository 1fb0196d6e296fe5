"""Flattening of arrays of records into rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from adweave.functions.json_text import parse_records
from adweave.reports import Field


def unnest(df: DataFrame, *columns: str, outer: bool = True) -> DataFrame:
    """Explode each array column, producing one row per combination of elements.

    With `outer`, a row with a null or empty array is kept with a null record. Otherwise it is dropped.
    """
    explode = explode_outer if outer else F.explode
    for column in columns:
        df = df.withColumn(column, explode(column))
    return df


def unnest_child(
    df: DataFrame, parent: str, child: str, *, outer: bool = True
) -> DataFrame:
    """Explode the `child` array of the already unnested `parent` record into a column named `child`."""
    return unnest(df.withColumn(child, col(parent)[child]), child, outer=outer)


def unnest_json_column(
    df: DataFrame, column: str, fields: Sequence[str], *, outer: bool = False
) -> DataFrame:
    """Parse a JSON column and explode it into one row per record, with `fields` as strings.

    Rows whose JSON is invalid or has no elements are dropped unless `outer` is set.
    """
    explode = explode_outer if outer else F.explode
    return df.withColumn(column, explode(parse_records({column: fields})[column]))


def unnest_json_field(
    df: DataFrame,
    parent: str,
    child: str,
    fields: Sequence[str],
    *,
    outer: bool = False,
) -> DataFrame:
    """Explode the `child` field of a record from `unnest_json_column`: a JSON array, possibly string-encoded."""
    return unnest_json_column(
        df.withColumn(child, col(parent)[child]), child, fields, outer=outer
    )


def project_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Replace unnested records with a top-level column for each of `fields`, preserving other columns."""
    fields = list(fields)
    records = {field.record for field in fields}
    projections = [f"{field.record}.{field.name} AS {field.column}" for field in fields]
    return df.selectExpr("*", *projections).drop(*records)

"""Profiling and validation of the record columns in raw tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from adweave.errors import TableStateError
from adweave.functions.json_text import infer_field_types
from adweave.functions.numbers import total
from adweave.operators.columns import with_loader_columns
from adweave.operators.json_records import (
    VALIDATION_ERRORS,
    validate_records,
    drop_parsed_records,
)
from adweave.reports import RUNTIME, SOURCE, Report
from adweave.storage import Location, create_work_folder


def profile_arrays(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, empty, single-element and multi-element arrays per source and typed array column.

    `flat_rows` is the source's row count after flattening all the columns.
    """

    def profile_column(column: str) -> Column:
        length = array_size(column)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(length.isNull()).alias("null_arrays"),
            count_if(length == 0).alias("empty_arrays"),
            count_if(length == 1).alias("single_arrays"),
            count_if(length > 1).alias("multi_arrays"),
            total(_count_null_elements(column)).alias("null_records"),
        )

    fan_out = math.prod(
        greatest(array_size(column), lit(1)).cast("long") for column in columns
    )
    profiles = array(*map(profile_column, columns)).alias("profiles")
    by_source = raw.groupBy(SOURCE).agg(profiles, F.sum(fan_out).alias("flat_rows"))
    return by_source.select(SOURCE, inline("profiles"), "flat_rows")


def profile_json_fields(raw: DataFrame, report: Report) -> DataFrame:
    """Return the record count and first and last runtime of each field and JSON type, per source and column.

    The same JSON string recurs across many fetches, so strings are deduplicated and counted per
    source first, then parsed only once.
    """
    payloads = with_loader_columns(raw, report).unpivot(
        [SOURCE, RUNTIME], list(report.records), "column_name", "text"
    )
    distinct_payloads = payloads.groupBy(SOURCE, "column_name", "text").agg(
        count("*").alias("copies"),
        F.min(RUNTIME).alias("first"),
        F.max(RUNTIME).alias("last"),
    )
    fields = distinct_payloads.select("*", inline(infer_field_types(col("text"))))
    return fields.groupBy(SOURCE, "column_name", "field_name", "json_type").agg(
        F.sum("copies").alias("record_count"),
        F.min("first").alias("first_runtime"),
        F.max("last").alias("last_runtime"),
    )


def write_clean_and_quarantine(
    raw: DataFrame, report: Report, clean: Location, quarantine: Location
) -> DataFrame:
    """Write valid JSON rows to the new table `clean`, and invalid rows with their errors to `quarantine`.

    Input columns are written unchanged, and the two row counts must sum to the input count. Returns
    one row per validation error in the quarantine table, with the raw text of the invalid column.
    """
    spark = raw.sparkSession
    with create_work_folder(spark) as work_folder:
        validated = work_folder.keep(drop_parsed_records(validate_records(raw, report)))
        validated.filter(col(VALIDATION_ERRORS).isNull()).drop(
            VALIDATION_ERRORS
        ).write.parquet(clean.path)
        validated.filter(col(VALIDATION_ERRORS).isNotNull()).hint(
            "rebalance"
        ).write.parquet(quarantine.path)

    rejected = spark.read.schema(validated.schema).parquet(quarantine.literal_path)
    output_count = (
        spark.read.schema(raw.schema)
        .parquet(clean.literal_path, quarantine.literal_path)
        .count()
    )
    input_count = raw.count()
    if output_count != input_count:
        raise TableStateError(
            f"{clean.path} and {quarantine.path} hold {output_count} rows, but the input has {input_count}."
        )

    text_by_column = create_map(
        *(part for column in report.records for part in (lit(column), col(column)))
    )
    errors = rejected.select("*", inline(VALIDATION_ERRORS)).withColumn(
        "raw_text", text_by_column[col("column_name")]
    )
    return errors.drop(VALIDATION_ERRORS, *report.records)


def _count_null_elements(column: str) -> Column:
    """Count the null elements in an array column.

    Nulls sort first, so the count is the number of elements before the minimum in the sorted array.
    This avoids a higher-order function, which would disable code generation.
    """
    leading_nulls = array_position(sort_array(column), array_min(column)) - 1
    is_single_non_null = (array_size(column) == 1) & get(column, 0).isNotNull()
    return when(is_single_non_null, 0).otherwise(
        coalesce(leading_nulls, array_size(column))
    )

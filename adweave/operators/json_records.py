"""Validation of raw JSON rows and conversion to the typed raw schema."""

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from adweave.functions.json_text import cast_json_value, parse_records
from adweave.reports import TEXT, Field, Report, group_fields_by_record

VALIDATION_ERRORS = "faults"
VALIDATION_ERRORS_TYPE = ArrayType(
    StructType().add("column_name", TEXT).add("reason", TEXT)
)
_STRING_RECORDS = "_texts"
_RECORDS = "_records"


def validate_records(raw_df: DataFrame, report: Report) -> DataFrame:
    """Parse each raw row's JSON columns and add a `faults` column, which is null for valid rows.

    `faults` lists the `column_name` and `reason` of each invalid column: 'invalid_json' if the text is
    not a single JSON value, or 'bad_value' if a field is present but cannot be cast to its type.
    """
    string_records, typed_records, errors = _build_parse_expressions(report.fields)
    parsed_df = (
        _repartition_if_small(raw_df)
        .withColumn(_STRING_RECORDS, string_records)
        .withColumn(_RECORDS, typed_records)
    )
    validated_df = parsed_df.withColumn(VALIDATION_ERRORS, errors).drop(_STRING_RECORDS)
    return validated_df.withColumn(
        VALIDATION_ERRORS, when(size(VALIDATION_ERRORS) > 0, col(VALIDATION_ERRORS))
    )


def clear_valid_json_text(validated_df: DataFrame) -> DataFrame:
    """Null out the JSON text of valid rows before storing them, since only their parsed records are needed."""
    is_invalid = col(VALIDATION_ERRORS).isNotNull()
    return validated_df.withColumns(
        {
            record: when(is_invalid, col(record))
            for record in _get_record_names(validated_df)
        }
    )


def drop_parsed_records(validated_df: DataFrame) -> DataFrame:
    """Drop the parsed records, leaving the original raw columns and `faults`."""
    return validated_df.drop(_RECORDS)


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with their JSON text replaced by arrays of typed records."""
    typed_columns = {
        record: col(f"{_RECORDS}.{record}")
        for record in _get_record_names(validated_df)
    }
    return (
        validated_df.filter(col(VALIDATION_ERRORS).isNull())
        .withColumns(typed_columns)
        .drop(_RECORDS, VALIDATION_ERRORS)
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original raw columns and `faults`."""
    return drop_parsed_records(validated_df).filter(col(VALIDATION_ERRORS).isNotNull())


def _repartition_if_small(raw_df: DataFrame) -> DataFrame:
    """Repartition a small source across all cores, since parsing is CPU-bound.

    Spark divides a small file into about one split per core, but all rows can end up in a single
    split. A source with at least two splits per core is not shuffled.
    """
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    return (
        raw_df.repartition(parallelism)
        if raw_df.rdd.getNumPartitions() < 2 * parallelism
        else raw_df
    )


def _get_record_names(validated_df: DataFrame) -> list[str]:
    return validated_df.schema[_RECORDS].dataType.names


@cache
def _build_parse_expressions(
    fields: tuple[Field, ...],
) -> tuple[Column, Column, Column]:
    """Build the expressions for string records, typed records and validation errors.

    They are cached because they are large and a stream needs them in every micro-batch.
    """
    records = group_fields_by_record(fields)
    return (
        parse_records(
            {record: [field.name for field in records[record]] for record in records}
        ),
        struct(
            *(
                _cast_records(record, records[record]).alias(record)
                for record in records
            )
        ),
        array_compact(
            array(
                *(
                    _build_validation_error(record, records[record])
                    for record in records
                )
            )
        ),
    )


def _cast_records(record: str, fields: Sequence[Field]) -> Column:
    def cast_fields(element: Column) -> Column:
        return struct(
            *(
                cast_json_value(element[field.name], field.type).alias(field.name)
                for field in fields
            )
        )

    string_records = col(f"{_STRING_RECORDS}.{record}")
    return (
        string_records
        if all(field.type == TEXT for field in fields)
        else transform(string_records, cast_fields)
    )


def _build_validation_error(record: str, fields: Sequence[Field]) -> Column:
    fields_to_cast = [field.name for field in fields if field.type != TEXT]

    def build_error(reason: str) -> Column:
        return struct(lit(record).alias("column_name"), lit(reason).alias("reason"))

    def has_cast_failure(raw: Column, typed: Column) -> Column:
        return reduce(
            operator.or_,
            (isnotnull(raw[name]) & isnull(typed[name]) for name in fields_to_cast),
        )

    parse_error = when(
        isnull(f"{_STRING_RECORDS}.{record}"), build_error("invalid_json")
    )
    if not fields_to_cast:
        return parse_error
    cast_failures = zip_with(
        f"{_STRING_RECORDS}.{record}", f"{_RECORDS}.{record}", has_cast_failure
    )
    return parse_error.when(
        array_contains(cast_failures, True), build_error("bad_value")
    )

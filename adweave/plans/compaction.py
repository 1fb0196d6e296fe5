"""Compact raw tables by dropping rows superseded by later loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, col, count, get, greatest, lit

from adweave.functions.numbers import zero_if_null
from adweave.operators.skew import join_lookup
from adweave.plans.unify import flatten
from adweave.reports import RUNTIME, SOURCE, Field, Report
from adweave.storage import Location, materialize


def drop_superseded_rows(raw: DataFrame, report: Report) -> DataFrame:
    """Return the typed raw rows, unchanged, that hold their source's latest version of at least one key.

    Nearly every raw row has a single key and is joined on it. Multi-key rows are joined on their
    arrays of key fields. No row IDs are generated, so the result is deterministic across task retries.
    """
    key_report = report.narrowed(report.key)
    version_columns = [SOURCE, RUNTIME, *report.key]
    key_arrays = {
        record: _project_key_fields(record, fields)
        for record, fields in key_report.records.items()
    }
    unexploded_arrays = {
        f"_all_{record}": array for record, array in key_arrays.items()
    }
    raw_join_keys = [SOURCE, RUNTIME, *unexploded_arrays]

    def flatten_keys(df: DataFrame) -> DataFrame:
        return flatten(
            df.withColumns(key_arrays | unexploded_arrays).select(
                *raw_join_keys, *key_arrays
            ),
            key_report,
        )

    latest_versions = materialize(
        flatten_keys(raw)
        .groupBy(SOURCE, *report.key)
        .agg(F.max(RUNTIME).alias(RUNTIME))
    )
    has_multiple_keys = (
        greatest(lit(1), *(array_size(record) for record in key_arrays)) > 1
    )

    key_exprs = {
        field.column: get(field.record, 0)[field.name] for field in key_report.fields
    }
    latest_single_key_rows = join_lookup(
        raw.filter(~has_multiple_keys).withColumns(key_exprs),
        latest_versions,
        version_columns,
        "semi",
    )

    multi_key_rows = materialize(raw.filter(has_multiple_keys))
    matched_keys = (
        join_lookup(
            flatten_keys(multi_key_rows), latest_versions, version_columns, "semi"
        )
        .select(*raw_join_keys)
        .distinct()
    )
    latest_multi_key_rows = join_lookup(
        multi_key_rows.withColumns(unexploded_arrays),
        matched_keys,
        raw_join_keys,
        "semi",
    )
    return latest_single_key_rows.select(*raw.columns).unionByName(
        latest_multi_key_rows.select(*raw.columns)
    )


def compact(raw: DataFrame, report: Report, destination: Location) -> DataFrame:
    """Write `raw` to a new table without superseded rows and return per-source row counts before and after.

    The compacted table produces the same report as `raw`, which is not modified.
    """
    drop_superseded_rows(raw, report).write.parquet(destination.path)
    compacted = raw.sparkSession.read.schema(raw.schema).parquet(
        destination.literal_path
    )
    counts_before = raw.groupBy(SOURCE).agg(count("*").alias("rows_before"))
    counts_after = compacted.groupBy(SOURCE).agg(count("*").alias("rows_after"))
    counts = counts_before.join(counts_after, SOURCE, "left").withColumn(
        "rows_after", zero_if_null("rows_after")
    )
    return counts.withColumn("rows_dropped", col("rows_before") - col("rows_after"))


def _project_key_fields(record: str, fields: list[Field]) -> Column:
    """Project an array of structs to `fields` in a form that allows nested column pruning."""
    return arrays_zip(
        *(col(f"{record}.{field.name}").alias(field.name) for field in fields)
    )

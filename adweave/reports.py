"""Report definitions: raw records, output columns, merge keys and storage layout."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SOURCE = "source_table"
LANDED_AT = "landed_at"
USER_ID = "_loader_user_id"
RUNTIME = "_loader_batch_runtime"
BATCH_ID = "_loader_batch_id"
OFFSET_MINUTES = "offset_minutes"
LOCAL_LOADED_AT = "local_loaded_at"

LOADER_COLUMNS = (USER_ID, RUNTIME, BATCH_ID)
AUDIT_COLUMNS = ("_last_updated", "_run_id")
CONVERTED_COLUMNS = ("converted_cost", "converted_value")
OWNER_IDS = ("campaign_id", "ad_group_id")
METRICS = ("clicks", "impressions", "cost_micros", "conversions", "conversions_value")

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
DATE = DateType()


class Encoding(StrEnum):
    """Record encoding of a raw table: arrays of structs or JSON strings."""

    TYPED = "typed"
    JSON = "json"


@dataclass(frozen=True)
class Field:
    """Mapping from field `name` of raw record `record` to output column `column`."""

    record: str
    name: str
    column: str
    type: DataType = TEXT
    json_type: DataType | None = None


def group_fields_by_record(fields: Iterable[Field]) -> dict[str, list[Field]]:
    """Group fields by record, in order of first appearance."""
    fields_by_record: dict[str, list[Field]] = {}
    for field in fields:
        fields_by_record.setdefault(field.record, []).append(field)
    return fields_by_record


@dataclass(frozen=True)
class Report:
    """Definition of a group of raw tables and the unified table built from them.

    Attributes:
        name: Name of the unified table.
        table_pattern: SQL LIKE pattern that a raw table's lower-cased name must match.
        fields: Record fields selected by the report, in output order.
        key: Columns that identify a row across fetches, used as the merge key during a refresh.
        cluster_by: Sort columns of the stored table.
        null_defaults: Default values that replace nulls, by column.
        encoding: Record encoding of the raw tables.
        loader: Loader name used in its metadata columns, as in `_<loader>_batch_id`.
        partition_by: Partition column of the stored table.
        converts_amounts: Whether to include cost and value converted to the exchange rate's currency.
        offset_hours: Time offset in hours per source. If set, the table includes local load times.
    """

    name: str
    table_pattern: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    cluster_by: tuple[str, ...]
    null_defaults: Mapping[str, int | str]
    encoding: Encoding = Encoding.TYPED
    loader: str = "loader"
    partition_by: str = "date"
    converts_amounts: bool = False
    offset_hours: Mapping[str, float | None] | None = None

    @property
    def records(self) -> dict[str, list[Field]]:
        """The selected fields, grouped by raw record column."""
        return group_fields_by_record(self.fields)

    @property
    def raw_loader_columns(self) -> dict[str, str]:
        """Mapping from `LOADER_COLUMNS` to their raw column names. JSON tables omit the leading underscore."""
        prefix = self.loader if self.encoding is Encoding.JSON else f"_{self.loader}"
        return {
            column: prefix + column.removeprefix("_loader") for column in LOADER_COLUMNS
        }

    @property
    def raw_schema(self) -> StructType:
        """The read schema for raw tables.

        Includes only the selected fields. Other fields are pruned from scans and may differ between sources.
        """
        schema = StructType()
        for record, fields in self.records.items():
            element_type = StructType(
                [StructField(field.name, field.type) for field in fields]
            )
            schema.add(
                record,
                TEXT if self.encoding is Encoding.JSON else ArrayType(element_type),
            )
        for column in self.raw_loader_columns.values():
            schema.add(column, INTEGER)
        return schema.add(LANDED_AT, TimestampNTZType())

    @property
    def schema(self) -> StructType:
        """The schema of the unified table."""
        columns = {
            "brand": TEXT,
            "store": TEXT,
            "exchange_currency_rate": NUMBER,
            "exchange_currency_code": TEXT,
            **{field.column: field.type for field in self.fields},
            **dict.fromkeys(LOADER_COLUMNS, INTEGER),
            "_last_updated": TimestampType(),
            "_run_id": TEXT,
        }
        if self.converts_amounts:
            columns |= dict.fromkeys(CONVERTED_COLUMNS, NUMBER)
        if self.offset_hours is not None:
            columns |= {
                OFFSET_MINUTES: IntegerType(),
                LOCAL_LOADED_AT: TimestampNTZType(),
            }
        return StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        )

    def narrowed(self, columns: Collection[str]) -> Report:
        """Return a copy with only the fields that map to `columns`, for jobs that need a subset."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.column in columns),
        )

    def with_numeric_ids(self) -> Report:
        """Return a copy that reads IDs as integers, so validation rejects JSON rows with non-integer IDs."""
        fields = (
            replace(field, type=INTEGER) if field.json_type == TEXT else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def as_json(self, null_defaults: Mapping[str, int | str]) -> Report:
        """Return a copy configured for JSON-encoded raw tables."""
        fields = tuple(
            replace(field, type=field.json_type or field.type) for field in self.fields
        )
        return replace(
            self, fields=fields, null_defaults=null_defaults, encoding=Encoding.JSON
        )


_CURRENCY = Field("customer", "currency_code", "currency_code")
_DATE = Field("segments", "date", "date", DATE)
_CAMPAIGN_FIELDS = (
    Field("campaign", "name", "campaign_name"),
    Field("campaign", "id", "campaign_id", INTEGER, json_type=TEXT),
    Field("campaign", "advertising_channel_type", "campaign_advertising_channel_type"),
    Field(
        "campaign",
        "advertising_channel_sub_type",
        "campaign_advertising_channel_sub_type",
    ),
)
_METRIC_FIELDS = (
    Field("metrics", "clicks", "clicks", INTEGER),
    Field("metrics", "conversions", "conversions", NUMBER),
    Field("metrics", "cost_micros", "cost_micros", INTEGER, json_type=NUMBER),
    Field("metrics", "conversions_value", "conversions_value", NUMBER),
    Field("metrics", "impressions", "impressions", INTEGER),
)

CAMPAIGN = Report(
    name="campaign",
    table_pattern="%adfeed%campaign",
    fields=(_CURRENCY, *_CAMPAIGN_FIELDS, *_METRIC_FIELDS, _DATE),
    key=("date", "campaign_id", "campaign_name"),
    cluster_by=("date", "campaign_id"),
    null_defaults={"campaign_id": 0},
)

SHOPPING = Report(
    name="shopping",
    table_pattern="%adfeed%shopping_performance_view",
    fields=(
        Field("customer", "resource_name", "customer_resource_name"),
        _CURRENCY,
        Field("campaign", "resource_name", "campaign_resource_name"),
        *_CAMPAIGN_FIELDS,
        Field("ad_group", "resource_name", "ad_group_resource_name"),
        Field("ad_group", "id", "ad_group_id", INTEGER, json_type=TEXT),
        Field("ad_group", "name", "ad_group_name"),
        *_METRIC_FIELDS,
        _DATE,
        Field("segments", "product_item_id", "product_item_id"),
        Field("segments", "product_title", "product_title"),
        Field(
            "shopping_performance_view",
            "resource_name",
            "shopping_performance_view_resource_name",
        ),
    ),
    key=(
        "customer_resource_name",
        "date",
        "ad_group_id",
        "campaign_id",
        "product_item_id",
        "product_title",
    ),
    cluster_by=("date", "ad_group_id", "campaign_id"),
    null_defaults={"product_item_id": "", "product_title": ""},
)

CAMPAIGN_JSON = CAMPAIGN.as_json(null_defaults={"currency_code": "", "campaign_id": ""})
SHOPPING_JSON = SHOPPING.as_json(null_defaults={})

REPORTS = {
    Encoding.TYPED: {report.name: report for report in (CAMPAIGN, SHOPPING)},
    Encoding.JSON: {report.name: report for report in (CAMPAIGN_JSON, SHOPPING_JSON)},
}
REPORT_NAMES = tuple(REPORTS[Encoding.TYPED])

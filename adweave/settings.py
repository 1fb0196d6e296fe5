"""User-configurable settings for how reports are built and where they are written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from adweave.errors import SettingsError
from adweave.reports import DATE, INTEGER, REPORT_NAMES, REPORTS, TEXT, Encoding, Report


@dataclass(frozen=True)
class NameTag:
    """Rule for deriving a brand or store from a token of the table name, or from a constant.

    Attributes:
        position: Zero-based index of the '_'-separated token. Negative values count from the end.
        from_table_name: If false, every table gets `default`.
        default: The constant value.
    """

    position: int = 0
    from_table_name: bool = True
    default: str = ""


@dataclass(frozen=True)
class ReportSettings:
    """Per-report overrides. Fields left as None keep the report's default."""

    enabled: bool = True
    table_pattern: str | None = None
    key: tuple[str, ...] | None = None
    cluster_by: tuple[str, ...] | None = None
    partition_by: str | None = None

    def apply(self, report: Report) -> Report:
        """Validate these overrides and return a copy of `report` with them applied.

        The key must include `date`, since metrics are daily, and may only use columns available on a raw
        row: brand, store and record fields. The partition column can be any date, string or integer column.
        """
        key = tuple(self.key or report.key)
        cluster_by = tuple(self.cluster_by or report.cluster_by)
        if "date" not in key:
            raise SettingsError(
                f"The key of report '{report.name}' must include 'date', not only {list(key)}."
            )
        unknown = set(key) - {
            "brand",
            "store",
            *(field.column for field in report.fields),
        }
        unknown |= set(cluster_by) - set(report.schema.names)
        if unknown:
            raise SettingsError(
                f"Report '{report.name}' cannot be keyed or clustered by {sorted(unknown)}."
            )
        partition_by = self.partition_by or report.partition_by
        if partition_by not in (
            column.name
            for column in report.schema
            if column.dataType in (DATE, TEXT, INTEGER)
        ):
            raise SettingsError(
                f"Report '{report.name}' cannot be partitioned by '{partition_by}'."
            )
        pattern = self.table_pattern or report.table_pattern
        return replace(
            report,
            table_pattern=pattern,
            key=key,
            cluster_by=cluster_by,
            partition_by=partition_by,
        )


@dataclass(frozen=True)
class Settings:
    """Pipeline settings shared across runs.

    Attributes:
        source_catalog: Catalog of the raw tables, matched exactly.
        source_schema: Schema of the raw tables, matched exactly.
        encoding: How records are encoded in the raw tables.
        loader: The loader name used in its metadata columns, as in `_<loader>_batch_id`.
        brand: How the `brand` column is derived.
        store: How the `store` column is derived.
        table_tags: Per-table overrides of `brand`, `store` or both, keyed by unqualified table name.
        currency_conversion: Whether to join exchange rates. If so, a rate table is required.
        base_currency: If set, only rates quoted from this currency are joined.
        amount_conversion: Whether to also store `converted_cost` and `converted_value`.
        timezone_conversion: Whether to also store `offset_minutes` and `local_loaded_at`.
        timezone_offsets: UTC offsets in hours, keyed by qualified source table. Other tables are not shifted.
        target_schema: Schema of the unified tables, without the suffix.
        target_suffix: Appended to `target_schema` with an underscore, unless empty.
        lookback_days: How many days before the latest stored load a refresh starts reading.
        full_refresh: Rebuild the tables from all raw rows instead of merging into them.
        backfill_sources: The qualified source tables whose full history `backfill` merges in.
        reports: Per-report overrides, keyed by report name.
    """

    source_catalog: str = "lake"
    source_schema: str = "raw"
    encoding: Encoding = Encoding.TYPED
    loader: str = "loader"
    brand: NameTag = NameTag(position=0)
    store: NameTag = NameTag(position=1)
    table_tags: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    currency_conversion: bool = True
    base_currency: str | None = None
    amount_conversion: bool = False
    timezone_conversion: bool = False
    timezone_offsets: Mapping[str, float | None] = field(default_factory=dict)
    target_schema: str = "analytics"
    target_suffix: str = "stg_adfeed"
    lookback_days: int = 30
    full_refresh: bool = False
    backfill_sources: Sequence[str] = ()
    reports: Mapping[str, ReportSettings] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = set(self.reports) - set(REPORT_NAMES)
        if unknown:
            raise SettingsError(f"There is no report named {sorted(unknown)}.")
        unknown = {tag for tags in self.table_tags.values() for tag in tags} - {
            "brand",
            "store",
        }
        if unknown:
            raise SettingsError(
                f"A table's tags are 'brand' and 'store', not {sorted(unknown)}."
            )
        if self.lookback_days < 0:
            raise SettingsError(
                f"lookback_days must not be negative, but is {self.lookback_days}."
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping keyed by attribute name, such as a parsed TOML file."""
        kwargs, defaults = dict(values), cls()
        try:
            tags = {
                name: replace(getattr(defaults, name), **kwargs.pop(name, {}))
                for name in ("brand", "store")
            }
            reports = {
                name: ReportSettings(**overrides)
                for name, overrides in kwargs.pop("reports", {}).items()
            }
            return cls(
                encoding=Encoding(kwargs.pop("encoding", defaults.encoding)),
                reports=reports,
                **tags,
                **kwargs,
            )
        except (TypeError, ValueError) as error:
            raise SettingsError(f"Invalid settings: {error}") from error

    @property
    def target_name(self) -> str:
        """The full name of the schema that holds the unified tables."""
        return "_".join(
            part for part in (self.target_schema, self.target_suffix) if part
        )

    def report(self, name: str) -> Report:
        """Return the named report for the configured encoding, with its overrides applied."""
        report = replace(
            REPORTS[self.encoding][name],
            loader=self.loader,
            converts_amounts=self.amount_conversion,
            offset_hours=self.timezone_offsets if self.timezone_conversion else None,
        )
        return self.reports.get(name, ReportSettings()).apply(report)

    def enabled_reports(self) -> list[Report]:
        """Return the reports to refresh."""
        return [
            self.report(name)
            for name in REPORT_NAMES
            if self.reports.get(name, ReportSettings()).enabled
        ]


@dataclass(frozen=True)
class Run:
    """A job run, recorded in the audit columns of the rows it writes. A naive time is treated as UTC."""

    id: str = "manual"
    time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        time = self.time if self.time.tzinfo else self.time.replace(tzinfo=UTC)
        object.__setattr__(self, "time", time.astimezone(UTC))

    @property
    def label(self) -> str:
        """A label that distinguishes runs with the same ID and sorts chronologically."""
        return f"{self.time:%Y%m%dT%H%M%S%f}-{self.id}"

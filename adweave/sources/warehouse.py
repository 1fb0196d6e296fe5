"""Shared warehouse logic: source table discovery by name, and brand and store tagging."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, from_json, lit

from adweave.errors import NoSourcesError, SettingsError
from adweave.functions.names import name_matches, extract_name_tag
from adweave.operators.columns import with_loader_columns
from adweave.reports import SOURCE, Report
from adweave.settings import Settings

MAX_INLINE_SOURCES = 10_000


class SourceTables:
    """The raw tables currently listed for a report.

    Attributes:
        report: The report that the tables feed.
        tables: One row per table, with `source_table`, `table_name`, `brand` and `store`.
    """

    def __init__(self, tables: DataFrame, report: Report) -> None:
        self.report = report
        self.tables = tables
        self._names = [
            row[SOURCE] for row in tables.select(SOURCE).take(MAX_INLINE_SOURCES + 1)
        ]

    def __bool__(self) -> bool:
        return bool(self._names)

    def names(self) -> list[str]:
        """Return the qualified names, for layouts that read each table separately and so limit the table count."""
        if len(self._names) > MAX_INLINE_SOURCES:
            raise SettingsError(
                f"Over {MAX_INLINE_SOURCES} tables match report '{self.report.name}'. Stack them."
            )
        return self._names

    def consolidate(self, raw_df: DataFrame) -> DataFrame:
        """Filter `raw_df` to these source tables and add the `brand`, `store` and `_loader_*` columns.

        With up to `MAX_INLINE_SOURCES` tables, the name filter is pushed down and the tags are broadcast.
        Above that limit, this falls back to a regular join.
        """
        raw_df = with_loader_columns(raw_df, self.report)
        tags_df = self.tables.select(SOURCE, "brand", "store")
        if len(self._names) > MAX_INLINE_SOURCES:
            return raw_df.join(tags_df, SOURCE)
        return raw_df.filter(col(SOURCE).isin(self._names)).join(
            broadcast(tags_df), SOURCE
        )


class Warehouse(ABC):
    """Base class for storage backends that hold one raw table per brand, store and report."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def list_tables(self, catalog: str, schema: str) -> DataFrame:
        """Return the qualified `source_table` and unqualified `table_name` of every table in a schema."""

    @abstractmethod
    def scan(self, sources: SourceTables, settings: Settings) -> DataFrame:
        """Read `sources` with the report's raw schema plus `source_table`. May include rows from other tables."""

    def matching_tables(
        self, report: Report, settings: Settings = Settings()
    ) -> DataFrame:
        """Return the tables whose names match the report's pattern, with their `brand` and `store`."""
        name_col = col("table_name")
        tables_df = self.list_tables(settings.source_catalog, settings.source_schema)
        tags = {
            "brand": extract_name_tag(name_col, settings.brand),
            "store": extract_name_tag(name_col, settings.store),
        }
        if settings.table_tags:
            overrides = from_json(
                lit(json.dumps(settings.table_tags)), "map<string, map<string, string>>"
            )[name_col]
            tags = {
                tag: coalesce(overrides[tag], default) for tag, default in tags.items()
            }
        return tables_df.filter(
            name_matches(name_col, report.table_pattern)
        ).withColumns(tags)

    def sources(self, report: Report, settings: Settings = Settings()) -> SourceTables:
        """Discover the report's source tables on every call. Raises `NoSourcesError` if none match."""
        sources = SourceTables(self.matching_tables(report, settings), report)
        if not sources:
            raise NoSourcesError(
                f"No table in {settings.source_catalog}.{settings.source_schema} matches "
                f"'{report.table_pattern}', so report '{report.name}' has no sources."
            )
        return sources

    def read(self, report: Report, settings: Settings = Settings()) -> DataFrame:
        """Read the union of the report's raw tables, with `source_table`, `brand` and `store`."""
        sources = self.sources(report, settings)
        return sources.consolidate(self.scan(sources, settings))

    def _listing(
        self, catalog: str, schema: str, names: Mapping[str, str]
    ) -> DataFrame:
        """Build a `list_tables` result from a mapping of physical table names to `table_name` values."""
        tables = {
            SOURCE: [f"{catalog}.{schema}.{name}" for name in names],
            "table_name": list(names.values()),
        }
        return self.spark.createDataFrame(
            pa.table(tables, pa.schema(dict.fromkeys(tables, pa.string())))
        )

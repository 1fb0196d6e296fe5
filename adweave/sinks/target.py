"""The target schema that holds the unified tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from adweave.functions.names import quote_identifier
from adweave.reports import AUDIT_COLUMNS, TEXT, Report
from adweave.settings import Settings
from adweave.sinks.quarantine import Quarantine
from adweave.sinks.table import PartitionedTable
from adweave.storage import Location


class TargetSchema:
    """A folder containing a unified table and a quarantine table for each report."""

    table_class = PartitionedTable

    def __init__(self, location: Location) -> None:
        self.location = location

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, settings: Settings = Settings()
    ) -> TargetSchema:
        """Return the configured target schema, located at `<root>/<target schema>_<suffix>`."""
        return cls(Location(spark, root) / settings.target_name)

    def table(self, report: Report, *, keyed: bool = True) -> PartitionedTable:
        """Return the report's unified table. Unless `keyed`, it allows duplicate keys and cannot be merged into."""
        return self._laid_out(
            report, report.name, report.schema, report.key if keyed else ()
        )

    def live_table(self, report: Report) -> PartitionedTable:
        """Return the report's streaming table. It has no audit columns, since a stream has no runs."""
        schema = StructType(
            [column for column in report.schema if column.name not in AUDIT_COLUMNS]
        )
        return self._laid_out(report, f"{report.name}_live", schema, report.key)

    def quarantine(self, report: Report) -> Quarantine:
        """Return the quarantine for the report's rejected raw rows."""
        return Quarantine(self.location / f"{report.name}_quarantine", report)

    def register(self, report: Report) -> None:
        """Register the report's table in the catalog as `<schema>.<report>`. Call again after each refresh.

        Strings are encoded in folder names, so a string-partitioned table is exposed as a view over `<report>_folders`.
        """
        spark = self.location.spark
        table = self.table(report)
        schema = self.location.name
        is_encoded = report.schema[report.partition_by].dataType == TEXT
        table_name = quote_identifier(
            schema, f"{report.name}_folders" if is_encoded else report.name
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")
        definition = f"{table_name} ({report.schema.toDDL()}) USING parquet PARTITIONED BY ({report.partition_by})"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {definition} LOCATION :path",
            {"path": table.location.path},
        )
        spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        if is_encoded:
            view_query = f"SELECT {', '.join(table.select_list())} FROM {table_name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(schema, report.name)} AS {view_query}"
            )

    def _laid_out(
        self, report: Report, name: str, schema: StructType, key: tuple[str, ...]
    ) -> PartitionedTable:
        layout = {
            "key": key,
            "cluster_by": report.cluster_by,
            "partition_by": report.partition_by,
        }
        return self.table_class(self.location / name, schema, **layout)

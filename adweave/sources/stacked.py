"""Warehouse layout in which raw tables are unioned into one Parquet table per report and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from adweave.reports import SOURCE, TEXT, Encoding, Report
from adweave.settings import Settings
from adweave.sources.warehouse import SourceTables, Warehouse

CATALOG_SCHEMA = (
    "source_table string, table_catalog string, table_schema string, table_name string"
)
RATES_SCHEMA = (
    "date date, from_currency_code string, to_currency_code string, value double"
)
OFFSETS_SCHEMA = "source_table string, offset_hours double"


class StackedWarehouse(Warehouse):
    """A warehouse backed by a folder of Parquet tables, each named `<table>.parquet`.

    `source_catalog` lists the raw tables. Their rows are stored in `<report>_raw`, or `<report>_raw_json`
    for JSON text, with `source_table` identifying each row's source. `exchange_rates` and
    `timezone_offsets` are required only by the jobs that use them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def list_tables(self, catalog: str, schema: str) -> DataFrame:
        catalog_df = self.table("source_catalog", CATALOG_SCHEMA)
        in_schema = (col("table_catalog") == catalog) & (col("table_schema") == schema)
        return catalog_df.filter(in_schema).select(SOURCE, "table_name")

    def scan(self, sources: SourceTables, settings: Settings) -> DataFrame:
        return self.stack(sources.report)

    def stack(self, report: Report) -> DataFrame:
        """Read the report's entire stacked table, including rows from tables that are not its sources."""
        suffix = "_json" if report.encoding is Encoding.JSON else ""
        return self.table(f"{report.name}_raw{suffix}", stacked_schema(report))

    def rates(self) -> DataFrame:
        """The daily exchange rates."""
        return self.table("exchange_rates", RATES_SCHEMA)

    def timezone_offsets(self) -> DataFrame:
        """Read each source table's UTC offset in hours."""
        return self.table("timezone_offsets", OFFSETS_SCHEMA)

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the folder, inferring the schema if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")


def stacked_schema(report: Report) -> StructType:
    """Return the report's raw schema with `source_table` prepended."""
    return StructType([StructField(SOURCE, TEXT), *report.raw_schema.fields])

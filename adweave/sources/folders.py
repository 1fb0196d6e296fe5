"""Raw tables stored in one folder per table."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from adweave.operators.broadcasts import broadcast_if_small
from adweave.reports import SOURCE
from adweave.settings import Settings
from adweave.sources.warehouse import SourceTables, Warehouse
from adweave.storage import Location


class FolderWarehouse(Warehouse):
    """Tables stored at `<root>/<catalog>/<schema>/<table>`, in a file format that Spark can read.

    Folder names preserve case. Folders that do not match a report are never opened. Matching
    folders may be empty or differ in fields that the report does not use.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark)
        self.root = Location(spark, root)
        self.file_format = file_format

    def list_tables(self, catalog: str, schema: str) -> DataFrame:
        names = (self.root / catalog / schema).names(folders_only=True)
        return self._listing(
            catalog, schema, {name: name for name in names if not name.startswith(".")}
        )

    def scan(self, sources: SourceTables, settings: Settings) -> DataFrame:
        """Read all folders in a single scan so that the query plan does not grow with the number of tables.

        Each row's source table is looked up by the folder name in its file URL.
        """
        parent = self.root / settings.source_catalog / settings.source_schema
        qualifier = f"{settings.source_catalog}.{settings.source_schema}."
        folders = {
            name: parent / name.removeprefix(qualifier) for name in sources.names()
        }
        paths = [folder.literal_path for folder in folders.values()]
        raw_df = self.spark.read.load(
            paths, self.file_format, sources.report.raw_schema, recursiveFileLookup=True
        )

        url_names = [folder.url_path.rpartition("/")[2] for folder in folders.values()]
        lookup_df = self.spark.createDataFrame(
            pa.table({SOURCE: list(folders), "url_name": url_names})
        )
        url_name = regexp_extract(
            "_metadata.file_path", f"{re.escape(parent.url_path)}/([^/]+)/", 1
        )
        joined_df = raw_df.withColumn("url_name", url_name).join(
            broadcast_if_small(lookup_df), "url_name"
        )
        return joined_df.select(SOURCE, *raw_df.columns)

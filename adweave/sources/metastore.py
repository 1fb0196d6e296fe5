"""Raw tables registered in one of the session's catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adweave.functions.names import quote_identifier
from adweave.reports import SOURCE
from adweave.settings import Settings
from adweave.sources.warehouse import SourceTables, Warehouse

ORIGINAL_NAME = "adweave.original_name"


class MetastoreWarehouse(Warehouse):
    """Tables registered in Spark as `<catalog>.<schema>.<table>`, in any storage format.

    Spark's built-in catalog lowercases names and rejects hyphens. A table can therefore declare its
    original name in the `adweave.original_name` property, which is then used for matching and for
    deriving brand and store. `Settings.table_tags` sets brand and store directly.
    """

    def list_tables(self, catalog: str, schema: str) -> DataFrame:
        def get_original_name(name: str) -> str:
            properties_df = self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(?)",
                [quote_identifier(catalog, schema, name)],
            )
            return dict(properties_df.collect()).get(ORIGINAL_NAME, name)

        names = []
        if self.spark.catalog.databaseExists(quote_identifier(catalog, schema)):
            tables_df = self.spark.sql(
                "SHOW TABLES IN IDENTIFIER(?)", [quote_identifier(catalog, schema)]
            )
            names = [
                table.tableName
                for table in tables_df.collect()
                if not table.isTemporary
            ]
        return self._listing(
            catalog, schema, {name: get_original_name(name) for name in names}
        )

    def scan(self, sources: SourceTables, settings: Settings) -> DataFrame:
        catalog = settings.source_catalog
        schema = settings.source_schema

        def read_table(source_table: str) -> DataFrame:
            raw_df = self.spark.table(
                quote_identifier(
                    catalog, schema, source_table.removeprefix(f"{catalog}.{schema}.")
                )
            )
            return raw_df.to(sources.report.raw_schema).select(
                lit(source_table).alias(SOURCE), "*"
            )

        return _union_balanced([read_table(name) for name in sources.names()])


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree, which keeps the plan shallow for thousands of tables."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _union_balanced(dfs[:middle]).unionByName(_union_balanced(dfs[middle:]))

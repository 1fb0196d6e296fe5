"""Quarantine table for raw rows that failed validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from adweave.operators.json_records import VALIDATION_ERRORS, VALIDATION_ERRORS_TYPE
from adweave.reports import INTEGER, LANDED_AT, LOADER_COLUMNS, SOURCE, TEXT, Report
from adweave.sinks.table import PartitionedTable
from adweave.storage import Location

REJECTED_BY = "rejected_by"


class Quarantine:
    """A report's rejected JSON rows, stored in full with their validation errors and partitioned by run or batch."""

    def __init__(self, location: Location, report: Report) -> None:
        columns = dict.fromkeys([SOURCE, *report.records], TEXT) | dict.fromkeys(
            LOADER_COLUMNS, INTEGER
        )
        columns |= {
            LANDED_AT: TimestampNTZType(),
            VALIDATION_ERRORS: VALIDATION_ERRORS_TYPE,
            REJECTED_BY: TEXT,
        }
        schema = StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        )
        self.table = PartitionedTable(location, schema, partition_by=REJECTED_BY)

    def add_run(self, rejected_df: DataFrame, label: str) -> None:
        """Append a run's rejected rows. Runs reread raw rows, so those already quarantined are skipped."""
        self._add(rejected_df, label, known_under=None)

    def add_batch(self, rejected_df: DataFrame, label: str) -> None:
        """Append a micro-batch's rejected rows. Replaying the batch adds only the rows it has not yet stored."""
        self._add(rejected_df, label, known_under=[label])

    def is_empty(self) -> bool:
        """Return whether the quarantine has no rows."""
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read all rejected rows, including the `faults` and `rejected_by` columns."""
        return self.table.read()

    def _add(
        self, rejected_df: DataFrame, label: str, known_under: list[str] | None
    ) -> None:
        self.table.recover()
        if self.table.exists():
            existing_df = self.table.read(known_under).drop(REJECTED_BY)
            rejected_df = rejected_df.select(existing_df.columns).exceptAll(existing_df)
        self.table.append(rejected_df.withColumn(REJECTED_BY, lit(label)))

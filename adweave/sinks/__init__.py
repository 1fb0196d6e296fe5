"""Output sinks: partitioned Parquet tables and their quarantine tables."""

from adweave.sinks.quarantine import Quarantine
from adweave.sinks.table import PartitionedTable
from adweave.sinks.target import TargetSchema

__all__ = ["PartitionedTable", "Quarantine", "TargetSchema"]

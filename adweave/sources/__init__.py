"""Discover and read the loader's raw tables across the supported storage layouts."""

from adweave.sources.folders import FolderWarehouse
from adweave.sources.metastore import MetastoreWarehouse
from adweave.sources.stacked import StackedWarehouse
from adweave.sources.warehouse import Warehouse

__all__ = ["FolderWarehouse", "MetastoreWarehouse", "StackedWarehouse", "Warehouse"]

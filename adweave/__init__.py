"""Unify raw advertising reports across brands and stores with Spark."""

from adweave.errors import AdweaveError
from adweave.plans.refresh import RefreshResult, backfill, export, refresh
from adweave.plans.repairs import ReplayResult, replay_quarantine
from adweave.reports import CAMPAIGN, CAMPAIGN_JSON, SHOPPING, SHOPPING_JSON, Encoding
from adweave.settings import NameTag, ReportSettings, Run, Settings
from adweave.sinks import TargetSchema
from adweave.sources import FolderWarehouse, MetastoreWarehouse, StackedWarehouse

__all__ = [
    "CAMPAIGN",
    "CAMPAIGN_JSON",
    "SHOPPING",
    "SHOPPING_JSON",
    "AdweaveError",
    "Encoding",
    "FolderWarehouse",
    "MetastoreWarehouse",
    "NameTag",
    "RefreshResult",
    "ReplayResult",
    "ReportSettings",
    "Run",
    "Settings",
    "StackedWarehouse",
    "TargetSchema",
    "backfill",
    "export",
    "refresh",
    "replay_quarantine",
]

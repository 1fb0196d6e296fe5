"""Structured Streaming jobs that incrementally update target tables as raw rows arrive.

No job uses a watermark, because a loader can deliver rows months late and they must still be processed.
Data that grows with the row count is looked up in the partitions of a stored table instead of being
held in streaming state. Batch processing is idempotent, so restarting a job from its checkpoint
neither loses nor duplicates rows.
"""

from adweave.streaming.inbox import read_inbox
from adweave.streaming.monitor import load_monitor_table, start_load_monitor
from adweave.streaming.redeliveries import fetches_table, start_dropping_redeliveries
from adweave.streaming.totals import (
    daily_totals_quarantine,
    daily_totals_table,
    start_daily_totals,
)
from adweave.streaming.upsert import start_upsert

__all__ = [
    "daily_totals_quarantine",
    "daily_totals_table",
    "fetches_table",
    "load_monitor_table",
    "read_inbox",
    "start_daily_totals",
    "start_dropping_redeliveries",
    "start_load_monitor",
    "start_upsert",
]

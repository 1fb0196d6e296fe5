"""Check that each streaming job matches the batch result on randomly ordered edge-case data after one crash."""

import random
import shutil
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adweave import (
    CAMPAIGN,
    CAMPAIGN_JSON,
    SHOPPING,
    SHOPPING_JSON,
    StackedWarehouse,
    TargetSchema,
    streaming,
)
from adweave.analytics.stores import daily_totals
from adweave.operators.json_records import validate_records, get_rejected_rows
from adweave.plans.current import current_campaigns
from adweave.plans.presets import build_settings
from adweave.plans.sql import CAMPAIGNS, JSON_PRODUCTS
from adweave.sinks import PartitionedTable
from adweave.streaming.monitor import aggregate_hourly_arrivals
from adweave.streaming.totals import METRIC_COLUMNS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    as_json,
    to_multiset,
    campaign_row,
    day,
    get_parquet_mtimes,
    write_file,
)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return StackedWarehouse(spark, awkward_dir)


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, crash after the second call to the given sink method, then restart."""

    @contextmanager
    def crash_after_second_call(method_name):
        original = getattr(PartitionedTable, method_name)
        calls = []

        def wrapper(*args):
            calls.append(original(*args))
            if len(calls) == 2:
                raise OSError("lost the cluster")

        with monkeypatch.context() as patch:
            patch.setattr(PartitionedTable, method_name, wrapper)
            yield

    def run_job(table_name, report, start_query, method_name):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
        random.Random(1).shuffle(rows)
        for part in range(3):
            write_file(
                tmp_path / "inbox" / f"{part}.parquet", table_name, rows[part::3]
            )
        raw = streaming.read_inbox(
            spark, str(tmp_path / "inbox"), report, files_per_batch=1
        )
        with crash_after_second_call(method_name), pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            start_query(raw).awaitTermination()
        start_query(raw).awaitTermination()

    return run_job


def test_campaign_upsert(warehouse, target, run_with_a_crash):
    def start_query(raw):
        return streaming.start_upsert(raw, CAMPAIGN, warehouse, target, warehouse.rates)

    run_with_a_crash("campaign_raw", CAMPAIGN, start_query, "_overwrite")
    assert_matches_sql(
        target.live_table(CAMPAIGN).read(), CAMPAIGNS.keyed(), warehouse.folder
    )


def test_json_upsert_quarantines_each_bad_row_once(warehouse, target, run_with_a_crash):
    settings = build_settings(SHOPPING_JSON)

    def start_query(raw):
        return streaming.start_upsert(
            raw, SHOPPING_JSON, warehouse, target, warehouse.rates, settings
        )

    run_with_a_crash("shopping_raw_json", SHOPPING_JSON, start_query, "upsert")
    assert_matches_sql(
        target.live_table(SHOPPING_JSON).read(), JSON_PRODUCTS.keyed(), warehouse.folder
    )
    validated_df = validate_records(
        warehouse.read(SHOPPING_JSON, settings), SHOPPING_JSON
    )
    expected = to_multiset(get_rejected_rows(validated_df), *SHOPPING.records)
    assert (
        expected
        and to_multiset(target.quarantine(SHOPPING_JSON).read(), *SHOPPING.records)
        == expected
    )


def test_daily_totals(warehouse, target, run_with_a_crash):
    def start_query(raw):
        return streaming.start_daily_totals(raw, warehouse, target)

    run_with_a_crash("campaign_raw", CAMPAIGN, start_query, "_overwrite")
    stored_df = streaming.daily_totals_table(target).read().drop("month")
    assert_same_rows(
        stored_df.toArrow(),
        daily_totals(current_campaigns(warehouse), METRIC_COLUMNS).toArrow(),
    )


def test_daily_totals_drop_groups_that_become_empty(
    spark, warehouse_of, target, tmp_path
):
    versions = [
        campaign_row(clicks=5, loaded=2),
        campaign_row(clicks=7, loaded=3, store="CA"),
        campaign_row(loaded=1),
    ]
    (tmp_path / "inbox").mkdir()
    raw = streaming.read_inbox(spark, str(tmp_path / "inbox"), CAMPAIGN)
    query = streaming.start_daily_totals(
        raw, warehouse_of(campaign_raw=versions), target, every="100 milliseconds"
    )
    snapshots = []
    try:
        for row in versions:
            warehouse_of(campaign_raw=[row]).stack(CAMPAIGN).write.parquet(
                str(tmp_path / "inbox"), mode="append"
            )
            query.processAllAvailable()
            snapshots.append(
                to_multiset(
                    streaming.daily_totals_table(target).read(), "store", "clicks"
                )
            )
    finally:
        query.stop()
    assert snapshots == [{("US", 5): 1}, {("CA", 7): 1}, {("CA", 7): 1}]


@pytest.mark.parametrize("job", ["upsert", "totals"])
def test_micro_batch_writes_only_changed_partitions(
    spark, warehouse_of, target, tmp_path, job
):
    initial_rows = [campaign_row(day(offset), loaded=5) for offset in range(3)]
    warehouse = warehouse_of(campaign_raw=initial_rows)
    settings = build_settings(CAMPAIGN, currency_conversion=False)

    def process_batch(name, rows):
        """Process one micro-batch and return the partitions with removed files and those with added files."""
        write_file(tmp_path / "inbox" / f"{name}.parquet", "campaign_raw", rows)
        raw = streaming.read_inbox(spark, str(tmp_path / "inbox"), CAMPAIGN)
        before = get_parquet_mtimes(target.location)
        if job == "upsert":
            streaming.start_upsert(
                raw, CAMPAIGN, warehouse, target, settings=settings
            ).awaitTermination()
        else:
            streaming.start_daily_totals(raw, warehouse, target).awaitTermination()
        after = get_parquet_mtimes(target.location)
        return [
            {path.parent.name for path in left.keys() - right}
            for left, right in ((before, after), (after, before))
        ]

    process_batch("first", initial_rows)
    assert process_batch(
        "stale", [*initial_rows, campaign_row(day(1), clicks=9, loaded=4)]
    ) == [set(), set()]
    months = {f"month={day(0)}"} if job == "totals" else set()
    mixed_rows = [
        initial_rows[0],
        campaign_row(day(1), campaign_id=2),
        campaign_row(day(2), loaded=6),
    ]
    assert process_batch("mixed", mixed_rows) == [
        {f"date={day(2)}", *months},
        {f"date={day(1)}", f"date={day(2)}", *months},
    ]


def test_daily_totals_quarantine_invalid_rows_and_new_stream_appends_to_quarantine(
    spark, warehouse_of, target, tmp_path
):
    # The truncated JSON and the non-numeric ID are synthetic test data.
    rows = [
        as_json(campaign_row()),
        as_json(campaign_row(), metrics="[{"),
        as_json(campaign_row(campaign_id="x")),
    ]
    write_file(tmp_path / "inbox" / "rows.parquet", "campaign_raw_json", rows)
    raw = streaming.read_inbox(spark, str(tmp_path / "inbox"), CAMPAIGN_JSON)
    settings = build_settings(CAMPAIGN_JSON)
    streaming.start_daily_totals(
        raw, warehouse_of(campaign_raw_json=rows), target, settings
    ).awaitTermination()

    restored = TargetSchema.under(spark, str(tmp_path / "restored"))
    shutil.copytree(
        tmp_path / "target",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    streaming.start_daily_totals(
        raw, warehouse_of(campaign_raw_json=rows), restored, settings
    ).awaitTermination()
    faults_df = (
        streaming.daily_totals_quarantine(restored).read().selectExpr("inline(faults)")
    )
    assert to_multiset(faults_df) == {
        ("metrics", "invalid_json"): 2,
        ("campaign", "bad_value"): 2,
    }
    assert to_multiset(
        streaming.daily_totals_table(restored).read(), "campaign_count"
    ) == {(1,): 1}


def test_load_monitor(warehouse, target, run_with_a_crash):
    def start_query(raw):
        return streaming.start_load_monitor(raw, SHOPPING, target)

    run_with_a_crash("shopping_raw", SHOPPING, start_query, "_overwrite")
    stored_df = streaming.load_monitor_table(target, SHOPPING).read().drop("month")
    assert_same_rows(
        stored_df.toArrow(),
        aggregate_hourly_arrivals(warehouse.stack(SHOPPING)).toArrow(),
    )


def test_deduplicates_redelivered_rows(warehouse, target, run_with_a_crash):
    def start_query(raw):
        return streaming.start_dropping_redeliveries(raw, CAMPAIGN_JSON, target)

    run_with_a_crash("campaign_raw_json", CAMPAIGN_JSON, start_query, "append")
    stored_df = streaming.fetches_table(target, CAMPAIGN_JSON).read().drop("load_date")
    assert to_multiset(stored_df) == dict.fromkeys(
        to_multiset(warehouse.stack(CAMPAIGN_JSON), *stored_df.columns), 1
    )

from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import unix_micros

from adweave import (
    CAMPAIGN,
    CAMPAIGN_JSON,
    SHOPPING,
    RefreshResult,
    ReportSettings,
    Run,
    Settings,
    export,
    refresh,
)
from adweave.errors import NoSourcesError, SettingsError, TableStateError
from adweave.plans.compaction import drop_superseded_rows
from adweave.plans.presets import build_settings
from adweave.plans.replay import WarehouseAsOf, rehearse_restart
from adweave.plans.unify import build_deduplicated_rows, build_report_rows
from adweave.reports import RUNTIME
from adweave.sinks import PartitionedTable
from adweave.sources import StackedWarehouse
from adweave.storage import materialize
from tests.comparison import assert_same_rows
from tests.rows import (
    as_json,
    to_multiset,
    campaign_row,
    day,
    runtime,
    shopping_row,
    get_parquet_mtimes,
    values,
)

CANADA = {"campaign_id": 2, "name": "Shop", "store": "CA", "currency": "CAD"}
RATES = [(day(0), "USD", "CAD", 1.25)]

# Each row is identified by its click count. The row loaded on day 40 sets the next run's cutoff to day 10.
FIRST_ROWS = [
    campaign_row(clicks=10, loaded=1),
    campaign_row(clicks=12, loaded=2),
    campaign_row(day(39), campaign_id=None, name="Orphan", clicks=3, loaded=40),
    campaign_row(clicks=5, loaded=2, **CANADA),
    campaign_row(day(1), loaded=3, metrics=[], **CANADA),
]
LATER_ROWS = [
    campaign_row(clicks=15, loaded=41),
    campaign_row(name="Brand v2", clicks=16, loaded=42),
    campaign_row(day(2), clicks=7, loaded=10, **CANADA),
    campaign_row(day(3), clicks=9, loaded=9, **CANADA),
    campaign_row(day(4), clicks=8, loaded=None, **CANADA),
]


@pytest.fixture
def run_on(warehouse_of, target):
    def run_job(rows, settings=build_settings(CAMPAIGN), run=None, job=refresh):
        warehouse = warehouse_of(
            campaign_raw=rows,
            exchange_rates=RATES,
            also_listed=[campaign_row()["source_table"]],
        )
        (result,) = job(warehouse, target, warehouse.rates(), settings, run)
        return result

    return run_job


def clicks(target, report=CAMPAIGN):
    return values(target.table(report).read(), "clicks")


def test_initial_load_then_incremental_refresh_then_full_refresh(run_on, target):
    assert run_on(FIRST_ROWS, run=Run("first")) == RefreshResult("campaign", None, 4)
    stored_df = target.table(CAMPAIGN).read()
    assert set(
        to_multiset(
            stored_df,
            "clicks",
            "campaign_id",
            "exchange_currency_rate",
            "exchange_currency_code",
        )
    ) == {
        (12, 1, 1.0, "USD"),
        (3, 0, 1.0, "USD"),
        (5, 2, 1.25, "USD"),
        (None, 2, 1.0, "CAD"),
    }

    assert run_on(FIRST_ROWS + LATER_ROWS, run=Run("second")) == RefreshResult(
        "campaign", runtime(10), 4
    )
    run_id_by_clicks = dict(
        target.table(CAMPAIGN).read().select("clicks", "_run_id").collect()
    )
    assert run_id_by_clicks == {
        None: "first",
        5: "first",
        3: "second",
        7: "second",
        15: "second",
        16: "second",
    }

    run_on(FIRST_ROWS + LATER_ROWS, build_settings(CAMPAIGN, full_refresh=True))
    assert clicks(target) == [None, 3, 5, 7, 8, 9, 15, 16]


def test_refresh_is_idempotent_with_null_keys(run_on, target):
    rows = [*FIRST_ROWS, campaign_row(None, name=None, loaded=39)]
    run = Run()
    run_on(rows, run=run)
    before = to_multiset(target.table(CAMPAIGN).read())
    run_on(rows, run=run)
    assert to_multiset(target.table(CAMPAIGN).read()) == before


def test_empty_table_is_refreshed_from_cutoff_zero(run_on, target):
    assert run_on([]) == RefreshResult("campaign", None, 0)
    assert run_on(LATER_ROWS).cutoff == 0
    assert clicks(target) == [7, 9, 15, 16]


def test_renamed_campaign_replaces_old_row_when_key_excludes_name(run_on, target):
    settings = build_settings(CAMPAIGN, ReportSettings(key=("date", "campaign_id")))
    run_on(FIRST_ROWS[:2], settings)
    run_on(FIRST_ROWS[:2] + LATER_ROWS[:2], settings)
    assert to_multiset(target.table(CAMPAIGN).read(), "campaign_name", "clicks") == {
        ("Brand v2", 16): 1
    }


def test_keeps_both_campaign_sources_when_key_includes_store(run_on, target):
    settings = build_settings(CAMPAIGN, ReportSettings(key=(*CAMPAIGN.key, "store")))
    run_on([campaign_row(clicks=1), campaign_row(clicks=2, store="CA")], settings)
    assert clicks(target) == [1, 2]


def test_export_keeps_ties_other_sources_and_null_and_zero_ids(run_on, target):
    tied = [campaign_row(clicks=2, loaded=2)] * 2 + [campaign_row(clicks=1, loaded=1)]
    missing_id = [
        campaign_row(campaign_id=None, clicks=4, loaded=1),
        campaign_row(campaign_id=0, clicks=5, loaded=2),
    ]
    assert (
        run_on(
            [*tied, campaign_row(clicks=3, store="CA"), *missing_id], job=export
        ).rows
        == 5
    )
    assert clicks(target) == [2, 2, 3, 4, 5]


def test_audit_columns_default_to_manual_run_id_and_current_time(run_on, target):
    before = datetime.now(UTC)
    run_on(FIRST_ROWS)
    audit_df = (
        target.table(CAMPAIGN).read().select("_run_id", unix_micros("_last_updated"))
    )
    ((run_id, micros),) = audit_df.distinct().collect()
    assert (
        run_id == "manual"
        and before.timestamp() <= micros / 1e6 <= datetime.now(UTC).timestamp()
    )


def test_run_times_are_normalized_to_utc():
    paris_run = Run(time=datetime(2024, 6, 1, 2, tzinfo=timezone(timedelta(hours=2))))
    assert paris_run.label == Run(time=datetime(2024, 6, 1)).label


def test_drops_json_rows_without_records_and_quarantines_malformed_rows_once(
    warehouse_of, target
):
    # The JSON is deliberately truncated. If the row were valid, it would replace the one with 12 clicks.
    malformed_row = as_json(campaign_row(loaded=39), metrics='[{"clicks": 99')
    warehouse = warehouse_of(
        campaign_raw_json=[*map(as_json, FIRST_ROWS), malformed_row]
    )
    assert target.quarantine(CAMPAIGN_JSON).is_empty()
    first, second = Run("first"), Run("second")
    for run in (first, first, second):
        refresh(
            warehouse, target, warehouse.rates(), build_settings(CAMPAIGN_JSON), run
        )
    assert set(
        to_multiset(target.table(CAMPAIGN_JSON).read(), "campaign_id", "clicks")
    ) == {("1", 12), ("", 3), ("2", 5)}
    rejected = to_multiset(
        target.quarantine(CAMPAIGN_JSON).read(), "metrics", "rejected_by"
    )
    assert rejected == {(malformed_row["metrics"], first.label): 1}

    redelivery_warehouse = warehouse_of(campaign_raw_json=[malformed_row] * 3)
    third = Run("third")
    refresh(
        redelivery_warehouse,
        target,
        warehouse.rates(),
        build_settings(CAMPAIGN_JSON),
        third,
    )
    assert to_multiset(target.quarantine(CAMPAIGN_JSON).read(), "rejected_by") == {
        (first.label,): 1,
        (third.label,): 2,
    }


@pytest.mark.parametrize(
    ("first_job", "overrides", "cause"),
    [
        (export, ReportSettings(), "key"),
        (refresh, ReportSettings(key=("date", "campaign_id")), "key"),
        (refresh, ReportSettings(partition_by="store"), "partition column"),
    ],
)
def test_changing_key_or_partition_column_requires_full_refresh(
    run_on, target, first_job, overrides, cause
):
    run_on(FIRST_ROWS, job=first_job)
    mtimes_before = get_parquet_mtimes(target.location)
    settings = build_settings(CAMPAIGN, overrides)
    with pytest.raises(TableStateError, match=f"its {cause} is"):
        run_on(FIRST_ROWS, settings)
    assert get_parquet_mtimes(target.location) == mtimes_before
    run_on(FIRST_ROWS, replace(settings, full_refresh=True))
    run_on(FIRST_ROWS + LATER_ROWS[:1], settings)
    assert clicks(target, settings.report("campaign")) == [None, 3, 5, 15]


def test_changing_encoding_requires_full_refresh(run_on, warehouse_of, target):
    run_on(FIRST_ROWS)
    warehouse = warehouse_of(
        campaign_raw_json=[as_json(campaign_row(day(50), clicks=6, loaded=51))]
    )
    with pytest.raises(TableStateError, match="campaign_id"):
        refresh(warehouse, target, warehouse.rates(), build_settings(CAMPAIGN_JSON))
    refresh(
        warehouse,
        target,
        warehouse.rates(),
        build_settings(CAMPAIGN_JSON, full_refresh=True),
    )
    assert clicks(target, CAMPAIGN_JSON) == [6]


def test_incremental_refresh_matches_rebuild_when_lookback_covers_all_loads(
    spark, awkward_dir, target
):
    warehouse = StackedWarehouse(spark, awkward_dir)
    settings = build_settings(CAMPAIGN, lookback_days=365)
    refresh(
        WarehouseAsOf(warehouse, datetime(2024, 3, 1)),
        target,
        warehouse.rates(),
        settings,
    )
    refresh(warehouse, target, warehouse.rates(), settings)
    rebuilt_df = build_deduplicated_rows(
        warehouse.read(CAMPAIGN), CAMPAIGN, warehouse.rates()
    )
    stored_df = target.table(CAMPAIGN).read().select(*rebuilt_df.columns)
    assert_same_rows(
        stored_df.dropna(subset=RUNTIME).toArrow(),
        rebuilt_df.dropna(subset=RUNTIME).toArrow(),
    )


def test_deduplication_is_independent_of_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    warehouse = StackedWarehouse(spark, awkward_dir)
    raw = warehouse.read(SHOPPING)
    rates = warehouse.rates()
    shuffled_df = build_deduplicated_rows(
        raw.union(raw).repartition(13), SHOPPING, rates.union(rates).repartition(3)
    )
    assert_same_rows(
        shuffled_df.toArrow(), build_deduplicated_rows(raw, SHOPPING, rates).toArrow()
    )


def test_report_keeps_all_duplicates_from_latest_load_of_hot_key(warehouse_of):
    rows = [
        campaign_row(clicks=1),
        campaign_row(clicks=2, loaded=2, metrics=[]),
        campaign_row(campaign_id=2, clicks=3),
    ]
    raw = warehouse_of(campaign_raw=rows[:2] * 6_000 + rows[2:]).read(CAMPAIGN)
    assert to_multiset(build_report_rows(raw, CAMPAIGN, None), "clicks") == {
        (None,): 6_000,
        (3,): 1,
    }


def test_refresh_skips_disabled_report(warehouse_of, target):
    settings = Settings(currency_conversion=False)
    refresh(
        warehouse_of(campaign_raw=[campaign_row()], shopping_raw=[shopping_row()]),
        target,
        None,
        settings,
    )
    updates = {"clicks": 2, "loaded": 2}
    updated_warehouse = warehouse_of(
        campaign_raw=[campaign_row(**updates)], shopping_raw=[shopping_row(**updates)]
    )
    refresh(
        updated_warehouse,
        target,
        None,
        replace(settings, reports={"shopping": ReportSettings(enabled=False)}),
    )
    assert (clicks(target, CAMPAIGN), clicks(target, SHOPPING)) == ([2], [1])
    assert target.location.name == "analytics_stg_adfeed"


def test_nothing_is_written_if_any_report_cannot_run(warehouse_of, target):
    warehouse = warehouse_of(campaign_raw=FIRST_ROWS)
    with pytest.raises(NoSourcesError, match="shopping"):
        refresh(warehouse, target, warehouse.rates())
    with pytest.raises(SettingsError, match="exchange rate"):
        refresh(warehouse, target, None, build_settings(CAMPAIGN))
    with pytest.raises(SettingsError, match="to_currency_code"):
        refresh(
            warehouse,
            target,
            warehouse.rates().drop("to_currency_code"),
            build_settings(CAMPAIGN),
        )
    assert not target.location.exists()


class TestRestart:
    # Recomputing the cutoff from the last row's runtime would skip the rows for earlier dates.
    ROWS = [*FIRST_ROWS, *LATER_ROWS, campaign_row(day(99), clicks=20, loaded=100)]
    FINAL_CLICKS = [None, 3, 5, 7, 15, 16, 20]

    def test_restarted_run_preserves_cutoff(self, run_on, target):
        run_on(FIRST_ROWS)
        assert run_on(
            self.ROWS, run=Run("second"), job=rehearse_restart
        ) == RefreshResult("campaign", runtime(10), 5)
        assert clicks(target) == self.FINAL_CLICKS

    @pytest.mark.parametrize(
        ("step", "after"),
        [("_check_key", True), ("_overwrite", False), ("_overwrite", True)],
    )
    def test_next_run_recovers_from_crash_at_any_step(
        self, run_on, target, monkeypatch, step, after
    ):
        original = getattr(PartitionedTable, step)

        def crash(*args):
            if after:
                original(*args)
            raise OSError("lost the cluster")

        run_on(FIRST_ROWS)
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="lost the cluster"
        ):
            patch.setattr(PartitionedTable, step, crash)
            run_on(self.ROWS)
        run_on(self.ROWS)
        assert clicks(target) == self.FINAL_CLICKS


def test_compaction_preserves_report_and_is_idempotent(spark, awkward_dir):
    raw = StackedWarehouse(spark, awkward_dir).read(SHOPPING)
    compacted = materialize(drop_superseded_rows(raw, SHOPPING))
    assert (
        drop_superseded_rows(compacted, SHOPPING).count()
        == compacted.count()
        < raw.count()
    )
    assert_same_rows(
        build_report_rows(compacted, SHOPPING, None).toArrow(),
        build_report_rows(raw, SHOPPING, None).toArrow(),
    )

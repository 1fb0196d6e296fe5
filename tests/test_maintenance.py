"""Test backfills, quarantine replays and optional columns. The malformed JSON and its repairs are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from adweave import (
    CAMPAIGN,
    SHOPPING_JSON,
    ReplayResult,
    ReportSettings,
    Run,
    Settings,
    TargetSchema,
    backfill,
    export,
    refresh,
    replay_quarantine,
)
from adweave.cli import main
from adweave.errors import NoSourcesError, SettingsError, TableStateError
from adweave.plans.presets import build_settings
from tests.rows import (
    as_json,
    to_multiset,
    campaign_row,
    day,
    make_repair,
    shopping_row,
    get_parquet_mtimes,
)

AMERICA, CANADA = (campaign_row(store=store)["source_table"] for store in ("US", "CA"))


def test_backfill_writes_only_new_keys_and_strictly_higher_versions(
    warehouse_of, target
):
    settings = build_settings(
        CAMPAIGN, currency_conversion=False, backfill_sources=[CANADA]
    )
    existing_rows = [
        campaign_row(day(1), loaded=5),
        campaign_row(day(2), loaded=90),
        campaign_row(day(3), store="CA"),
    ]
    backfill_rows = [
        campaign_row(day(offset), loaded=loaded, store="CA")
        for offset, loaded in ((1, 6), (2, 6), (4, None))
    ]
    warehouse = warehouse_of(
        campaign_raw=[*existing_rows, *backfill_rows, campaign_row(day(5))]
    )
    with pytest.raises(TableStateError, match="Refresh it first"):
        backfill(warehouse, target, None, settings)
    refresh(
        warehouse_of(campaign_raw=existing_rows), target, None, settings, Run("first")
    )

    assert backfill(warehouse, target, None, settings, Run("back"))[0].rows == 2
    run_id_by_date = dict(
        target.table(CAMPAIGN).read().select("date", "_run_id").collect()
    )
    assert run_id_by_date == {
        day(1): "back",
        day(2): "first",
        day(3): "first",
        day(4): "back",
    }

    mtimes = get_parquet_mtimes(target.location)
    assert backfill(warehouse, target, None, settings, Run("again"))[0].rows == 0
    assert (
        backfill(warehouse, target, None, replace(settings, backfill_sources=[])) == []
    )
    with pytest.raises(NoSourcesError, match="typo"):
        backfill(
            warehouse,
            target,
            None,
            replace(settings, backfill_sources=[AMERICA, "typo"]),
        )
    assert get_parquet_mtimes(target.location) == mtimes


def test_replay_releases_exactly_the_rows_valid_after_repair(
    warehouse_of, target, tmp_path, capsys
):
    def make_malformed_row(item, **overrides):
        return as_json(shopping_row(item=item, loaded=2), metrics="[{", **overrides)

    repaired, invalid, unmatched, stale, partial = map(
        make_malformed_row, ["mended", "spoilt", "ignored", "late", "half"]
    )
    partial, valid_json = partial | {"customer": "{"}, '[{"clicks": 7}]'
    repairs = [
        (repaired, "metrics", "{"),
        (repaired, "metrics", valid_json),
        (invalid, "metrics", valid_json),
    ]
    repairs += [(invalid, "metrics", "["), (unmatched, "Metrics", valid_json)]
    repairs += [(stale, "metrics", valid_json), (partial, "metrics", None)]
    warehouse = warehouse_of(
        shopping_raw_json=[
            repaired,
            repaired,
            invalid,
            unmatched,
            stale,
            partial,
            as_json(shopping_row(item="late", loaded=3)),
        ],
        shopping_json_repairs=[
            make_repair(index, *repair) for index, repair in enumerate(repairs)
        ],
    )
    settings, repairs = build_settings(
        SHOPPING_JSON, currency_conversion=False
    ), warehouse.table("shopping_json_repairs")
    refresh(warehouse, target, None, settings, Run("first"))

    result = replay_quarantine(
        warehouse, target, SHOPPING_JSON, repairs, None, settings, Run("replay")
    )
    assert result == ReplayResult("shopping", released=3, remaining=3, rows=1)
    stored_rows = to_multiset(
        target.table(SHOPPING_JSON).read(), "product_item_id", "clicks", "_run_id"
    )
    assert stored_rows == {("mended", 7, "replay"): 1, ("late", 1, "first"): 1}
    quarantined_df = (
        target.quarantine(SHOPPING_JSON)
        .read()
        .selectExpr("segments", "metrics", "size(faults)")
    )
    assert to_multiset(quarantined_df) == {
        (row["segments"], "[{", 1 + (row is partial)): 1
        for row in (invalid, unmatched, partial)
    }

    mtimes = get_parquet_mtimes(target.location)
    input_args = [
        f"--stacked={warehouse.folder}",
        f"--repairs={warehouse.folder}/shopping_json_repairs.parquet",
    ]
    options = [
        "--report=shopping",
        "--source-catalog=vault",
        "--encoding=json",
        "--no-currency-conversion",
    ]
    assert (
        main(["replay", *input_args, *options, f"--target-root={tmp_path / 'target'}"])
        == 0
    )
    assert (
        '"released": 0, "remaining": 3' in capsys.readouterr().out
        and get_parquet_mtimes(target.location) == mtimes
    )


def test_refresh_with_repairs_preserves_replayed_rows(warehouse_of, target, tmp_path):
    repaired, unrepaired = (
        as_json(shopping_row(item=item, loaded=2), metrics="[{")
        for item in ("mended", "hopeless")
    )
    warehouse = warehouse_of(
        shopping_raw_json=[
            as_json(shopping_row(item="mended", loaded=1)),
            repaired,
            unrepaired,
        ],
        shopping_json_repairs=[make_repair(1, repaired, "metrics", '[{"clicks": 7}]')],
    )
    settings = build_settings(SHOPPING_JSON, currency_conversion=False)
    repairs = warehouse.table("shopping_json_repairs")
    refresh(warehouse, target, None, settings, Run("first"))
    replay_quarantine(
        warehouse, target, SHOPPING_JSON, repairs, None, settings, Run("replay")
    )

    path_args = [
        f"--stacked={warehouse.folder}",
        f"--target-root={tmp_path / 'target'}",
    ]
    options = [
        "--disable=campaign",
        "--source-catalog=vault",
        "--encoding=json",
        "--no-currency-conversion",
    ]
    repair_args = [
        "--repairs",
        "shopping",
        f"{warehouse.folder}/shopping_json_repairs.parquet",
    ]
    assert main(["refresh", *path_args, *options, *repair_args, "--run-id=next"]) == 0
    assert to_multiset(
        target.table(SHOPPING_JSON).read(), "product_item_id", "clicks", "_run_id"
    ) == {("mended", 7, "next"): 1}
    assert to_multiset(target.quarantine(SHOPPING_JSON).read(), "segments") == {
        (unrepaired["segments"],): 1
    }
    with pytest.raises(SettingsError, match="campaign"):
        refresh(warehouse, target, None, settings, repairs={"campaign": repairs})


@pytest.mark.parametrize("job", [refresh, export])
def test_amount_and_timezone_conversions_are_opt_in(warehouse_of, target, job):
    rows = [campaign_row(campaign_id=1, currency="CAD", _loader_batch_runtime=1)]
    rows += [campaign_row(campaign_id=2, store="CA")]
    rows += [
        campaign_row(
            campaign_id=3, currency="EUR", store="DE", _loader_batch_runtime=2**63 - 1
        )
    ]
    rates = [(day(0), "USD", "CAD", 1.25), (day(0), "USD", "EUR", 0)]
    warehouse = warehouse_of(campaign_raw=rows, exchange_rates=rates)
    base_settings = build_settings(
        CAMPAIGN, timezone_offsets={AMERICA: -7, CANADA: 5.5}
    )
    settings = replace(base_settings, amount_conversion=True, timezone_conversion=True)
    assert base_settings.report("campaign").schema == CAMPAIGN.schema
    assert (
        replace(base_settings, amount_conversion=True)
        .report("campaign")
        .schema.names[-1]
        == "converted_value"
    )

    job(warehouse, target, warehouse.rates(), settings)
    stored_df = target.table(settings.report("campaign")).read()
    assert set(
        to_multiset(
            stored_df,
            "cost_micros",
            "converted_cost",
            "offset_minutes",
            "local_loaded_at",
        )
    ) == {
        (1_000_000, 0.8, -420, datetime(1969, 12, 31, 17, 0, 0, 1000)),
        (1_000_000, 1.0, 330, datetime(2024, 1, 2, 5, 30)),
        (1_000_000, None, 0, None),
    }
    with pytest.raises(TableStateError, match="converted_cost"):
        refresh(warehouse, target, warehouse.rates(), base_settings)


def test_registered_table_preserves_string_partition_values(
    spark, warehouse_of, tmp_path
):
    settings = build_settings(
        CAMPAIGN, ReportSettings(partition_by="store"), currency_conversion=False
    )
    target = TargetSchema.under(
        spark, str(tmp_path), Settings(target_schema="by_store")
    )
    stores = ["US", "", "Zü rich"]
    rows = [
        campaign_row(campaign_id=index, store=store)
        for index, store in enumerate(stores)
    ]
    refresh(warehouse_of(campaign_raw=rows), target, None, settings)
    target.register(settings.report("campaign"))
    assert to_multiset(spark.table("by_store_stg_adfeed.campaign"), "store") == {
        (store,): 1 for store in stores
    }
    assert (tmp_path / "by_store_stg_adfeed" / "campaign" / "store=US").is_dir()

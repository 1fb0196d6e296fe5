import json

import pytest

from adweave import CAMPAIGN_JSON, Encoding, NameTag, Settings, TargetSchema
from adweave.cli import main
from adweave.errors import SettingsError
from tests.rows import (
    as_json,
    to_multiset,
    campaign_row,
    day,
    runtime,
    shopping_row,
    write_file,
)

SETTINGS_FILE = """
source_catalog = "vault"
encoding = "json"
target_schema = "ignored"
currency_conversion = false

[brand]
from_table_name = false
default = "House"

[reports.campaign]
table_pattern = "%adverts"
key = ["date", "campaign_id"]
"""


def test_refresh_prints_summary_for_each_written_table(warehouse_of, tmp_path, capsys):
    data_dir = warehouse_of(
        campaign_raw=[campaign_row(loaded=9)], shopping_raw=[shopping_row()]
    ).folder
    input_args = [f"--stacked={data_dir}", f"--rates={data_dir}/exchange_rates.parquet"]
    command = ["refresh", *input_args, f"--target-root={tmp_path}"]
    assert main(command) == 0
    assert main([*command, "--disable=shopping", "--lookback-days=2"]) == 0
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"report": "campaign", "cutoff": None, "rows": 1},
        {"report": "shopping", "cutoff": None, "rows": 1},
        {"report": "campaign", "cutoff": runtime(7), "rows": 1},
    ]
    assert (tmp_path / "analytics_stg_adfeed" / "shopping" / f"date={day(0)}").is_dir()


def test_registered_table_reflects_each_refresh(spark, warehouse_of, tmp_path):
    options = [
        f"--target-root={tmp_path}/it's here",
        "--disable=shopping",
        "--no-currency-conversion",
        "--register",
    ]
    for dates in ([day(0), day(1)], [day(1), day(2), None]):
        data_dir = warehouse_of(
            campaign_raw=[campaign_row(report_date) for report_date in dates]
        ).folder
        assert (
            main(["refresh", f"--stacked={data_dir}", "--full-refresh", *options]) == 0
        )
        assert set(
            to_multiset(spark.table("analytics_stg_adfeed.campaign"), "date")
        ) == {(report_date,) for report_date in dates}


def test_cli_options_override_settings_file(spark, tmp_path):
    rows = [as_json(campaign_row()), as_json(campaign_row(name="Renamed", loaded=2))]
    write_file(
        tmp_path / "vault" / "raw" / "Acme_US_Adverts" / "part-0.parquet",
        "campaign_raw_json",
        rows,
    )
    (tmp_path / "settings.toml").write_text(SETTINGS_FILE)
    path_args = [
        f"--folders={tmp_path}",
        f"--target-root={tmp_path}",
        f"--settings={tmp_path / 'settings.toml'}",
    ]
    assert (
        main(
            [
                "export",
                *path_args,
                "--disable=shopping",
                "--target-schema=ads",
                "--run-id=nightly",
            ]
        )
        == 0
    )
    table = TargetSchema.under(
        spark, str(tmp_path), Settings(target_schema="ads")
    ).table(CAMPAIGN_JSON)
    assert to_multiset(table.read(), "brand", "store", "campaign_name", "_run_id") == {
        ("House", "US", "Renamed", "nightly"): 1
    }


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("upsert", "campaign_live", 1),
        ("daily-totals", "daily_totals", 1),
        ("load-monitor", "campaign_arrivals", 2),
        ("drop-redeliveries", "campaign_fetches", 2),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, warehouse_of, tmp_path, job, table, rows
):
    input_rows = [as_json(campaign_row(loaded=load_day)) for load_day in (1, 1, 2)]
    write_file(tmp_path / "inbox" / "part-0.parquet", "campaign_raw_json", input_rows)
    data_dir = warehouse_of(campaign_raw_json=input_rows).folder
    source_args = [
        f"--stacked={data_dir}",
        "--source-catalog=vault",
        "--encoding=json",
        "--report=campaign",
    ]
    path_args = [
        f"--inbox={tmp_path}/inbox",
        f"--rates={data_dir}/exchange_rates.parquet",
        f"--target-root={tmp_path}",
    ]
    assert main(["stream", job, *source_args, *path_args]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/analytics_stg_adfeed/{table}").count() == rows
    )


def test_lists_queries_and_writes_query_results(spark, warehouse_of, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "campaign_current" in capsys.readouterr().out
    path_args = [
        f"--stacked={warehouse_of(campaign_raw=[campaign_row(clicks=4)]).folder}",
        f"--output={tmp_path}/result",
    ]
    assert main(["query", "no_such_query", *path_args]) == 1
    assert main(["query", "campaign_current", *path_args]) == 0
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result"), "clicks") == {(4,): 1}


def test_failed_job_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["refresh", f"--folders={tmp_path}", f"--target-root={tmp_path}"]) == 1
    assert "no exchange rate table" in capsys.readouterr().err


def test_omitted_settings_use_defaults():
    settings = Settings.from_mapping({"encoding": "json", "store": {"default": "US"}})
    assert settings == Settings(
        encoding=Encoding.JSON, store=NameTag(position=1, default="US")
    )
    assert Settings(target_suffix="").target_name == "analytics"


@pytest.mark.parametrize(
    "values",
    [
        {"lookback": 3},
        {"lookback_days": -1},
        {"encoding": "xml"},
        {"brand": {"place": 1}},
        {"reports": {"keywords": {}}},
        {"reports": {"campaign": {"key": ["campaign_id"]}}},
        {"reports": {"campaign": {"key": ["date", "_run_id"]}}},
        {"reports": {"campaign": {"cluster_by": ["colour"]}}},
        {"reports": {"campaign": {"partition_by": "conversions"}}},
        {"table_tags": {"Acme_US_AdFeed_campaign": {"shop": "US"}}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        Settings.from_mapping(values).enabled_reports()

"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from adweave import CAMPAIGN, CAMPAIGN_JSON, SHOPPING, StackedWarehouse
from adweave.operators import broadcasts
from adweave.operators.incremental import loaded_since
from adweave.operators.json_records import validate_records
from adweave.operators.rates import attach_rates
from adweave.operators.unnest import unnest_json_column
from adweave.plans.current import (
    current_campaigns,
    load_current_products,
    load_products_with_id,
)
from adweave.plans.unify import (
    build_deduplicated_rows,
    build_report_rows,
    build_table_rows,
)
from adweave.products.spend import get_top_products


@pytest.fixture
def warehouse(spark, sample_dir):
    return StackedWarehouse(spark, sample_dir)


@pytest.fixture
def plan_of(capsys, session_settings):
    """Capture physical plans with automatic broadcast joins disabled, so only explicit broadcasts appear."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "100000",
        }
    )

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("report", [CAMPAIGN, SHOPPING], ids=["campaign", "shopping"])
def test_report_shuffles_once_after_partial_deduplication(warehouse, plan_of, report):
    plan = plan_of(build_report_rows(warehouse.read(report), report, warehouse.rates()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Python" not in plan


def test_cutoff_and_source_filters_are_pushed_down(warehouse, plan_of):
    plan = plan_of(
        build_deduplicated_rows(
            loaded_since(warehouse.read(CAMPAIGN), 123), CAMPAIGN, None
        )
    )
    assert "GreaterThanOrEqual(_loader_batch_runtime,123)" in plan
    assert "In(source_table, [lake.raw." in plan


def test_unused_nested_fields_are_pruned(warehouse, plan_of):
    assert "url_custom_parameters" not in plan_of(current_campaigns(warehouse))
    assert "advertising_channel_sub_type" not in plan_of(
        load_current_products(warehouse)
    )


def test_large_rate_table_is_not_broadcast(warehouse, plan_of, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", 10)
    assert "SortMergeJoin" in plan_of(
        attach_rates(current_campaigns(warehouse), warehouse.rates())
    )


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 1_000)
    narrow_df = spark.range(10)
    wide_df = spark.range(10).selectExpr("array(repeat('x', 200)) AS titles")
    assert (
        broadcasts.broadcast_if_small(narrow_df) is not narrow_df
        and broadcasts.broadcast_if_small(wide_df) is wide_df
    )


def test_key_uniqueness_check_adds_no_shuffle(warehouse, plan_of, target):
    plan = plan_of(
        target.table(SHOPPING)._check_key(
            build_table_rows(warehouse.read(SHOPPING), SHOPPING, warehouse.rates())
        )
    )
    assert (
        "repeated key" in plan
        and len(re.findall(r"Exchange hashpartitioning.*product_title", plan)) == 1
    )


def test_top_products_apply_partial_limit_before_shuffle(warehouse, plan_of):
    plan = plan_of(get_top_products(load_products_with_id(warehouse)))
    assert re.search(r"WindowGroupLimit.*row_number\(\), 10, Partial", plan)


def test_filter_does_not_reparse_json(warehouse, plan_of):
    plan = plan_of(
        unnest_json_column(warehouse.stack(CAMPAIGN_JSON), "segments", ["date"])
    )
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1


def test_json_in_single_row_group_is_parsed_on_all_cores(
    spark, warehouse, session_settings
):
    session_settings({"spark.sql.files.openCostInBytes": "1"})
    validated_df = validate_records(warehouse.stack(CAMPAIGN_JSON), CAMPAIGN_JSON)
    assert (
        validated_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )

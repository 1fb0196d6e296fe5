"""Test the analyses on small synthetic datasets against hand-calculated results."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from adweave.analytics.trends import (
    compute_rolling_spend,
    detect_spend_anomalies,
    compute_weekly_change,
)
from adweave.currency.chains import convert_daily_spend
from adweave.currency.daily import (
    compute_constant_currency_spend,
    coverage,
    get_daily_rates,
    with_last_known_rate,
)
from adweave.history.names import build_name_history
from adweave.history.restatements import compute_conversion_lag, find_restatements
from adweave.history.snapshots import build_as_of_snapshots
from adweave.models.demand import demand_index
from adweave.plans.changes import compute_metric_changes, detect_rebuild_drift
from adweave.products.assortment import (
    compute_launch_cohorts,
    find_missing_listings,
    build_product_dimension,
)
from adweave.quality.duplicates import find_duplicate_keys, find_double_counted_spend
from adweave.quality.loads import compare_lookbacks, find_date_gaps, compute_freshness
from adweave.quality.reconciliation import compare_encodings, compare_with_products
from adweave.sources.stacked import RATES_SCHEMA
from adweave.streaming.monitor import aggregate_hourly_arrivals
from tests.rows import DAY_MILLIS, to_multiset, day, flat_table, runtime

MILLION = 1_000_000
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda columns, *values: flat_table(spark, columns, values)


def assert_rows(df, columns, *expected):
    assert to_multiset(df, *columns.split()) == Counter(expected)


class TestCurrency:
    @pytest.fixture
    def rates(self, spark):
        quotes = [
            (day(1), "USD", "CAD", 1.0),
            (day(1), "USD", "CAD", 2.0),
            (day(2), "USD", "CAD", 0.0),
        ]
        quotes += [
            (day(3), "USD", "CAD", 6.0),
            (day(3), "USD", "EUR", 0.5),
            (FEBRUARY, "USD", "CAD", 8.0),
        ]
        return spark.createDataFrame([*quotes, (None, "USD", "CAD", 9.0)], RATES_SCHEMA)

    def test_daily_rates_keep_rows_with_nulls_in_unrelated_columns(self, rates):
        daily_rates_df = get_daily_rates(
            rates.selectExpr("*", "CAST(NULL AS STRING) AS remark"), "USD"
        )
        assert_rows(
            daily_rates_df,
            "date rate",
            (day(1), 2.0),
            (day(3), 6.0),
            (day(3), 0.5),
            (FEBRUARY, 8.0),
        )

    def test_forward_fills_last_valid_rate(self, rows, rates):
        data = [
            (day(0), "CAD"),
            (day(2), "CAD"),
            (day(99), "CAD"),
            (day(2), "USD"),
            (day(2), None),
        ]
        result_df = with_last_known_rate(
            rows("date currency_code", *data), rates, "USD"
        )
        assert_rows(
            result_df,
            "rate_date rate",
            (None, None),
            (day(1), 2.0),
            (FEBRUARY, 8.0),
            (day(2), 1.0),
            (None, None),
        )

    def test_constant_currency_spend_uses_previous_month_average_rate(
        self, rows, rates
    ):
        spend_df = rows(
            "date currency_code cost_micros",
            (day(2), "CAD", 6 * MILLION),
            (FEBRUARY, "CAD", 16 * MILLION),
        )
        monthly_df = compute_constant_currency_spend(spend_df, rates, "USD")
        assert_rows(
            monthly_df,
            "month cost previous_rate constant_cost",
            (day(0), 3, None, None),
            (FEBRUARY, 2, 4, 4),
        )

    def test_coverage_classifies_rate_status(self, rows, rates):
        spend_df = rows(
            "date currency_code",
            *((day(n), "CAD") for n in range(4)),
            (day(0), "USD"),
            (day(0), None),
        )
        expected = [
            ("missing", 0),
            ("ambiguous", 2),
            ("unusable", 1),
            ("ok", 1),
            ("base", 0),
        ]
        assert_rows(coverage(spend_df, rates, "USD"), "status rate_rows", *expected)

    def test_multi_hop_conversion_uses_inverse_rate(self, rows, rates):
        spend_df = rows(
            "date currency_code cost_micros",
            *((day(3), c, 24 * MILLION) for c in ("EUR", "CAD", "ZAR")),
        )
        expected = [("EUR", 0, 1, 24), ("CAD", 2, 12, 2), ("ZAR", None, None, None)]
        assert_rows(
            convert_daily_spend(spend_df, rates, "EUR"),
            "currency_code hops rate cost",
            *expected,
        )


class TestHistory:
    def test_name_history_tracks_reverts_and_breaks_ties_by_max_name(self, rows):
        names_df = rows(
            "campaign_name runtime",
            ("A", 1),
            ("A", 2),
            ("A", 3),
            ("B", 3),
            (None, 4),
            ("A", 5),
            ("C", None),
        )
        expected = [(1, "A", 1, 3), (2, "B", 3, 5), (3, "A", 5, None)]
        assert_rows(
            build_name_history(names_df),
            "name_version campaign_name valid_from valid_to",
            *expected,
        )

    def test_restatements_include_only_changed_metrics(self, rows):
        restatements_df = find_restatements(
            rows("runtime clicks", (1, 5), (2, 5), (3, 8), (4, None), (5, None))
        )
        assert_rows(
            restatements_df,
            "runtime previous_runtime clicks_delta",
            (3, 2, 3),
            (4, 3, None),
        )

    def test_conversion_lag_handles_null_channel_and_zero_final_conversions(self, rows):
        search_rows = [
            (1, "SEARCH", runtime(1), 1.0),
            (1, "SEARCH", runtime(2.5), 3.0),
            (1, "SEARCH", runtime(9), 4.0),
        ]
        null_channel_rows = [(2, None, runtime(1), 1.0), (2, None, runtime(2), 0.0)]
        lag_df = compute_conversion_lag(
            rows(
                "campaign_id channel_type runtime conversions",
                *search_rows,
                *null_channel_rows,
            )
        )
        expected = [("SEARCH", 1, 0.25), ("SEARCH", 2, 0.75), (None, 1, None)]
        assert_rows(lag_df, "channel_type age_days completeness", *expected)

    def test_snapshot_uses_latest_runtime_landed_before_midnight(self, rows):
        loads = [
            (2, datetime(2024, 1, 1, 23, 59)),
            (1, datetime(2024, 1, 2, 12)),
            (3, datetime(2024, 1, 3)),
        ]
        snapshots_df = build_as_of_snapshots(
            rows("runtime landed_at", *loads), [day(offset) for offset in range(4)]
        )
        assert_rows(
            snapshots_df,
            "as_of _loader_batch_runtime",
            (day(1), 2),
            (day(2), 2),
            (day(3), 3),
        )


class TestLoads:
    @pytest.fixture
    def raw(self, rows):
        next_day = datetime(2024, 1, 2)
        loads = [
            ("a", runtime(0), next_day),
            ("a", runtime(0), next_day + timedelta(milliseconds=1)),
        ]
        loads += [
            ("a", None, next_day + timedelta(hours=1)),
            ("a", runtime(3), datetime(2024, 1, 20)),
        ]
        return rows(
            "source_table runtime landed_at",
            *loads,
            ("b", runtime(5), datetime(2024, 1, 6)),
        )

    @pytest.fixture
    def tables(self, rows):
        return rows("source_table", ("a",), ("b",), ("idle",))

    def test_delay_of_exactly_one_day_is_not_late(self, tables, raw):
        columns = "source_table load_count behind_ms longest_gap_ms row_count late_rows no_runtime_rows"
        expected_a = ("a", 2, 2 * DAY_MILLIS, 3 * DAY_MILLIS, 4, 2, 1)
        assert_rows(
            compute_freshness(tables, raw),
            columns,
            expected_a,
            ("b", 1, 0, None, 1, 0, 0),
            ("idle", 0, None, None, 0, 0, 0),
        )

    def test_hourly_arrivals_use_same_lateness_threshold_as_freshness(self, raw):
        expected = [
            (2, 1, 0, DAY_MILLIS + 1),
            (1, 0, 1, None),
            (1, 1, 0, 16 * DAY_MILLIS),
            (1, 0, 0, 0),
        ]
        assert_rows(
            aggregate_hourly_arrivals(raw),
            "row_count late_rows no_runtime_rows max_delay_ms",
            *expected,
        )

    def test_lookback_cutoff_is_inclusive(self, tables, raw):
        lookbacks_df = compare_lookbacks(
            tables, raw, datetime(2024, 1, 10), [1, 2]
        ).filter("source_table = 'a'")
        expected = [(runtime(4), 0, 1, 1), (runtime(3), 1, 1, 0)]
        assert_rows(lookbacks_df, "cutoff read_rows new_rows missed_rows", *expected)

    def test_finds_date_gaps_within_each_campaign(self, rows):
        daily_df = rows(
            "campaign_id date",
            (1, day(0)),
            (1, day(1)),
            (1, day(1)),
            (1, day(4)),
            (2, day(9)),
        )
        assert_rows(
            find_date_gaps(daily_df),
            "campaign_id gap_start gap_end missing_days",
            (1, day(2), day(3), 2),
        )


class TestConsistency:
    def test_duplicate_check_includes_null_keys_and_counts_null_as_distinct_value(
        self, rows
    ):
        report_df = rows(
            "campaign_id runtime clicks",
            (None, 1, 5),
            (None, None, 5),
            (None, 1, 5),
            (7, 1, 5),
        )
        duplicates_df = find_duplicate_keys(report_df, ["campaign_id"])
        assert_rows(
            duplicates_df,
            "campaign_id row_count runtime_count rate_count metric_count",
            (None, 3, 2, 1, 1),
        )

    def test_finds_double_counted_spend_after_campaign_rename(self, rows):
        data = [(1, "Old", 30), (1, "New", 40), (2, "A", 5), (2, None, 5)]
        report_df = rows("campaign_id campaign_name cost_micros", *data)
        excess_df = find_double_counted_spend(
            report_df, report_df.filter("campaign_name IN ('New', 'A')")
        )
        assert_rows(
            excess_df,
            "campaign_id current_name reported_cost_micros excess_cost_micros",
            (1, "New", 70, 30),
        )

    def test_compares_only_stores_with_both_encodings(self, rows):
        typed_df = rows(
            "store campaign_id clicks",
            ("US", 1, 5),
            ("US", 2, 5),
            ("US", 0, None),
            ("CA", 1, 5),
        )
        json_df = rows("campaign_id clicks", (1, 5), (2, 2), (2, 3), (4, 1))
        comparison_df = compare_encodings(
            typed_df,
            json_df.withColumn("campaign_id", json_df.campaign_id.cast("string")),
        )
        expected = [
            ("1", "equal"),
            ("2", "different"),
            ("", "typed_only"),
            ("4", "json_only"),
        ]
        assert_rows(comparison_df, "campaign_id status", *expected)

    def test_reconciles_campaign_totals_with_product_totals(self, rows):
        campaign_rows = [
            (1, "SHOPPING", 10),
            (2, "PERFORMANCE_MAX", 10),
            (3, "SHOPPING", None),
            (4, "SEARCH", 10),
        ]
        products_df = rows("campaign_id cost_micros", (1, 4), (1, 6), (2, 7), (5, 2))
        comparison_df = compare_with_products(
            rows("campaign_id channel_type cost_micros", *campaign_rows), products_df
        )
        expected = [
            (1, "equal", 0),
            (2, "different", 3),
            (3, "campaign_only", 0),
            (5, "products_only", -2),
        ]
        assert_rows(
            comparison_df, "campaign_id status unassigned_cost_micros", *expected
        )

    def test_change_detection_is_null_and_nan_safe(self, rows):
        before_df = rows(
            "campaign_id clicks conversions",
            (None, 1, math.nan),
            (2, None, 0.0),
            (3, 9, 0.0),
        )
        after_df = rows(
            "campaign_id clicks conversions",
            (None, 1, math.nan),
            (2, 4, 0.0),
            (5, 6, None),
        )
        changes_df = compute_metric_changes(before_df, after_df, ["campaign_id"])
        assert_rows(
            changes_df,
            "campaign_id change clicks_delta",
            (2, "update", 4),
            (5, "insert", 6),
        )
        drift_df = detect_rebuild_drift(before_df, after_df, ["campaign_id"])
        assert_rows(
            drift_df,
            "campaign_id change old_clicks new_clicks",
            (2, "changed", None, 4),
            (5, "added", None, 6),
        )


class TestTrends:
    def test_rolling_windows_use_calendar_days(self, rows):
        data = [
            (day(24), 2 * MILLION, 6.0),
            (day(30), -2 * MILLION, None),
            (day(31), 4 * MILLION, 2.0),
        ]
        rolling_df = compute_rolling_spend(
            rows("date cost_micros conversions_value", *data)
        )
        expected = [
            (2 * MILLION, 2 * MILLION, 3),
            (0, 0, None),
            (2 * MILLION, 4 * MILLION, 2),
        ]
        assert_rows(rolling_df, "cost_micros_7d cost_micros_mtd roas_28d", *expected)

    def test_weekly_change_compares_only_consecutive_weeks(self, rows):
        data = [
            (1, day(6), 0),
            (1, day(7), 30),
            (1, day(14), 45),
            (1, day(28), 5),
            (None, day(13), 10),
        ]
        changes_df = compute_weekly_change(rows("ad_group_id date cost_micros", *data))
        expected = [
            (0, None, None),
            (30, None, 0.75),
            (45, 0.5, 1),
            (5, None, 1),
            (10, None, 0.25),
        ]
        assert_rows(changes_df, "cost_micros cost_change campaign_share", *expected)

    def test_anomaly_threshold_is_exclusive(self, rows):
        costs = {
            1: [9, 10, 10, 11, 16],
            2: [9, 10, 10, 11, 15],
            3: [10, 10, 10, 10, 99],
            4: [9, 10, 11, 99],
        }
        daily_df = rows(
            "campaign_id date cost_micros",
            *((n, day(d), c) for n in costs for d, c in enumerate(costs[n])),
        )
        assert_rows(
            detect_spend_anomalies(daily_df, min_days=5),
            "campaign_id median_cost median_deviation score",
            (1, 10, 1, 6),
        )

    def test_demand_index_is_unaffected_by_late_starting_campaign(self, rows):
        data = [
            (1, day(0), 10),
            (1, day(1), 20),
            (1, day(2), 30),
            (2, day(1), 2),
            (2, day(2), 3),
            (3, day(0), 0),
        ]
        actual = dict(
            demand_index(rows("campaign_id date clicks", *data))
            .select("date", "demand_index")
            .collect()
        )
        assert actual == pytest.approx({day(0): 0.5, day(1): 1.0, day(2): 1.5})


class TestAssortment:
    def test_current_title_uses_latest_date_and_breaks_ties_by_max_title(self, rows):
        data = [
            (day(0), "Zeta", 1),
            (day(1), "Jug", 1),
            (day(1), "Mug", 2),
            (day(5), "", 1),
        ]
        product_dim_df = build_product_dimension(
            rows("date product_title campaign_id", *data)
        )
        assert_rows(
            product_dim_df,
            "current_title last_date active_days campaign_count title_count",
            ("Mug", day(5), 3, 2, 3),
        )

    def test_missing_listing_requires_conversions_in_another_store(self, rows):
        listings = [
            ("US", "a", 2.0),
            ("US", "a", -1.0),
            ("CA", "a", None),
            ("DE", "b", 0.0),
        ]
        missing_df = find_missing_listings(
            rows("store product_item_id conversions", *listings)
        )
        assert_rows(
            missing_df,
            "product_item_id store converting_stores conversions_elsewhere",
            ("a", "DE", 1, 2),
        )

    def test_assigns_cohort_by_first_impression_week(self, rows):
        data = [
            ("a", day(0), 1),
            ("b", day(6), 1),
            ("a", day(14), 1),
            ("c", day(0), 0),
            ("c", day(7), 1),
        ]
        cohorts_df = compute_launch_cohorts(
            rows("product_item_id date impressions", *data)
        )
        assert_rows(
            cohorts_df,
            "cohort_week weeks_since retention",
            (day(0), 0, 1),
            (day(0), 2, 0.5),
            (day(7), 0, 1),
        )

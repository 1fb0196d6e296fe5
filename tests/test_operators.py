import math
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from adweave.operators import broadcasts
from adweave.operators.columns import drop_columns_strict
from adweave.operators.components import build_star_edges, with_connected_components
from adweave.operators.keys import join_on
from adweave.operators.rates import (
    RATE,
    RATE_CODE,
    attach_rates,
    with_converted_amounts,
)
from adweave.operators.running_totals import with_running_total
from adweave.operators.skew import find_hot_keys, join_lookup, with_group_aggregates
from adweave.operators.timezones import with_local_times
from adweave.operators.unnest import unnest
from adweave.operators.versions import (
    keep_latest_versions,
    deduplicate_by_key,
    with_version_rank,
)
from adweave.reports import BATCH_ID, RUNTIME
from adweave.sources.stacked import OFFSETS_SCHEMA, RATES_SCHEMA
from tests.comparison import assert_same_rows
from tests.rows import to_multiset, day, values

VERSIONS_SCHEMA = f"key string, {RUNTIME} bigint, {BATCH_ID} bigint, b string, a double"


def test_unnest_cross_joins_arrays_and_keeps_null_or_empty_ones_only_if_outer(spark):
    rows = [(1, [1, 2], [3, 4, 5]), (2, [], [6]), (3, [7], None)]
    df = spark.createDataFrame(rows, "id int, left array<int>, right array<int>")
    assert values(unnest(df, "left", "right"), "id") == [1] * 6 + [2, 3]
    assert values(unnest(df, "left", "right", outer=False), "id") == [1] * 6


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="idd"):
        drop_columns_strict(spark.range(1), "idd")


def test_latest_versions_keep_ties_and_rank_nulls_last(spark):
    runtimes = [("k", 2), ("k", 2), ("k", 1), ("k", None), (None, None), (None, None)]
    df = spark.createDataFrame(runtimes, f"key string, {RUNTIME} bigint")
    assert to_multiset(keep_latest_versions(df, ["key"])) == {
        ("k", 2): 2,
        (None, None): 2,
    }
    expected_ranks = {
        ("k", 2, 1): 2,
        ("k", 1, 2): 1,
        ("k", None, 3): 1,
        (None, None, 1): 2,
    }
    assert to_multiset(with_version_rank(df, ["key"])) == expected_ranks


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ((2, None, None, None), (1, 9, "z", 9.0)),
        ((1, 1, None, None), (None, 9, "z", 9.0)),
        ((1, 2, None, None), (1, 1, "z", 9.0)),
        ((1, 1, "a", 2.0), (1, 1, "z", 1.0)),
        ((1, 1, "a", math.nan), (1, 1, "z", math.inf)),
        ((1, 1, "\U0001f375", 1.0), (1, 1, "Ｍ", 1.0)),
    ],
)
def test_deduplication_orders_by_runtime_then_batch_then_columns_by_name(
    spark, winner, loser
):
    df = spark.createDataFrame(
        [(None, *row) for row in (loser, winner, winner, loser)], VERSIONS_SCHEMA
    )
    assert to_multiset(deduplicate_by_key(df, ["key"]), RUNTIME, BATCH_ID, "b") == {
        winner[:3]: 1
    }


class TestHotKey:
    """Test skewed data: the null key has a third of 120,000 rows across two loads; other keys have one or two rows."""

    @pytest.fixture
    def rows(self, spark):
        row_id = col("id")
        key = when(row_id % 3 != 0, floor(row_id / 3)).alias("key")
        return spark.range(120_000, numPartitions=8).select(
            key, (row_id % 2).alias(RUNTIME)
        )

    def test_detects_only_the_hot_key(self, rows):
        is_hot = find_hot_keys(rows, ["key"])
        assert to_multiset(rows.filter(is_hot).groupBy("key").count()) == {
            (None, 40_000): 1
        }
        assert find_hot_keys(rows.filter(~is_hot), ["key"]) is None

    def test_group_aggregates_are_unaffected_by_skew(self, rows):
        result_df = with_group_aggregates(
            rows, ["key"], {"size": count("*"), "sum": F.sum(RUNTIME)}
        )
        assert to_multiset(result_df.groupBy("size", "sum").count()) == {
            (40_000, 20_000, 40_000): 1,
            (2, 1, 80_000): 1,
        }

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_lookup_join_matches_regular_join(self, spark, rows, how):
        lookup_df = spark.createDataFrame(
            [(None, "hot"), (7, "ordinary"), (-1, "unused")], "key bigint, label string"
        )
        assert_same_rows(
            join_lookup(rows, lookup_df, ["key"], how).toArrow(),
            join_on(rows, lookup_df, ["key"], how).toArrow(),
        )

    def test_keeps_all_ties_without_shuffling_them_to_one_partition(self, rows):
        latest_df = keep_latest_versions(rows, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert to_multiset(latest_df.groupBy(isnull("key"), RUNTIME).count()) == {
            (True, 1, 20_000): 1,
            (False, 1, 40_000): 1,
        }
        assert (
            max(
                values(latest_df.filter(isnull("key")).groupBy("task").count(), "count")
            )
            == 2_500
        )

    def test_version_ranks_are_unaffected_by_skew(self, rows):
        rank_counts_df = (
            with_version_rank(rows, ["key"]).groupBy(RUNTIME, "version_rank").count()
        )
        assert to_multiset(rank_counts_df) == {(1, 1, 60_000): 1, (0, 2, 60_000): 1}


class TestRates:
    @pytest.fixture
    def rows(self, spark):
        currency_rows = [(day(0), code) for code in ("CAD", "GBP", "INR", "JPY", None)]
        return spark.createDataFrame(currency_rows, "date date, currency_code string")

    @pytest.mark.parametrize("broadcast_rows", [100, 1])
    def test_rate_and_currency_code_fall_back_independently(
        self, spark, rows, monkeypatch, broadcast_rows
    ):
        monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", broadcast_rows)
        rate_rows = [
            (day(0), "USD", "CAD", 1.25),
            (day(0), "EUR", "CAD", 1.5),
            (day(0), "USD", "GBP", None),
            (day(0), None, "INR", 80.0),
            (day(0), "USD", None, 9.0),
            (day(-1), "USD", "JPY", 150.0),
        ]
        rates_df = spark.createDataFrame(rate_rows, RATES_SCHEMA)
        assert set(
            to_multiset(attach_rates(rows, rates_df), "currency_code", RATE_CODE, RATE)
        ) == {
            ("CAD", "USD", 1.25),
            ("CAD", "EUR", 1.5),
            ("GBP", "USD", 1.0),
            ("INR", "INR", 80.0),
            ("JPY", "JPY", 1.0),
            (None, None, 1.0),
        }

    def test_disabled_conversion_differs_from_missing_rate(self, rows):
        assert to_multiset(attach_rates(rows, None), RATE_CODE, RATE) == {
            (None, 1.0): 5
        }

    @pytest.mark.parametrize(("divide", "converted"), [(True, -5.0), (False, -20.0)])
    def test_converts_in_both_directions_and_returns_null_for_zero_rate(
        self, spark, divide, converted
    ):
        amounts_df = spark.createDataFrame(
            [(-10.0, 2.0), (10.0, 0.0)], f"amount double, {RATE} double"
        )
        result_df = with_converted_amounts(
            amounts_df, {"new": col("amount")}, divide=divide
        )
        assert values(result_df, "new") == [None, converted]


def test_local_times_apply_source_timezone_offset(spark):
    offset_hours = {
        "west": -7.0,
        "half": 5.5,
        "far": 24.5,
        "unset": None,
        "UNLISTED": 3.0,
    }
    loaded_at = datetime(2024, 1, 1, 3)
    df = spark.createDataFrame(
        [(name.lower(), loaded_at) for name in offset_hours],
        "source_table string, at timestamp_ntz",
    )
    shifted_df = with_local_times(
        df,
        spark.createDataFrame(list(offset_hours.items()), OFFSETS_SCHEMA),
        {"local": "at"},
    )
    local_times = {
        "west": datetime(2023, 12, 31, 20),
        "half": datetime(2024, 1, 1, 8, 30),
    }
    assert (
        dict(shifted_df.select("source_table", "local").collect())
        == {name.lower(): loaded_at for name in offset_hours} | local_times
    )
    assert to_multiset(with_local_times(df, None, {"local": "at"}), "local") == {
        (loaded_at,): 5
    }


def test_running_totals_continue_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), row_id, rng.randint(1, 5))
        for row_id in range(500)
    ]
    df = spark.createDataFrame(rows, "store string, id int, cost bigint")
    expected = Counter()
    for store in ("big", "small", None):
        sorted_rows = sorted(
            (row for row in rows if row[0] == store), key=lambda row: (-row[2], row[1])
        )
        running_totals = list(accumulate(row[2] for row in sorted_rows))
        expected.update(
            (*row, i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(sorted_rows)
        )
    result_df = with_running_total(df, ["store"], [desc("cost"), asc("id")], "cost")
    assert (
        to_multiset(
            result_df, "store", "id", "cost", "position", "running_total", "group_total"
        )
        == expected
    )


def test_connected_components_span_long_chains_and_stay_within_scope(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [("x", a, b) for a, b in pairwise(chain)]
    edges += [("y", 5, 4), ("y", 4, 5), ("y", 7, 7), ("y", 8, 9), ("y", 9, 6)]
    nodes = [("x", node) for node in range(301)] + [
        ("y", node) for node in range(4, 10)
    ]
    nodes_df = spark.createDataFrame(nodes, "scope string, node int")
    result_df = with_connected_components(
        nodes_df, spark.createDataFrame(edges, "scope string, a int, b int"), ["scope"]
    )
    sizes = {("x", 0): 300, ("x", 300): 1, ("y", 4): 2, ("y", 6): 3, ("y", 7): 1}
    assert to_multiset(result_df, "scope", "component", "component_size") == {
        (*key, size): size for key, size in sizes.items()
    }


def test_group_is_connected_by_star_edges_instead_of_all_pairs(spark):
    members_df = (
        spark.range(1000)
        .toDF("node")
        .withColumns({"scope": lit("x"), "title": lit("same")})
    )
    assert to_multiset(build_star_edges(members_df, ["scope"], ["title"]), "a") == {
        (0,): 999
    }

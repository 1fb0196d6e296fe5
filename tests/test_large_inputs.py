"""Test the code paths for large inputs on small datasets by lowering the size thresholds."""

import re
from collections import Counter
from importlib import import_module

import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from adweave.operators import skew
from adweave.operators.versions import deduplicate_versions, keep_latest_versions
from adweave.plans.changes import get_changed_rows
from adweave.plans.presets import FIRST_RUN, SECOND_RUN, build_settings
from adweave.plans.refresh import refresh
from adweave.plans.replay import rehearse_restart
from adweave.query_index import discover_queries
from adweave.reports import BATCH_ID, CAMPAIGN, RUNTIME
from adweave.sinks import PartitionedTable
from adweave.sinks.partitions import assign_partitions_to_tasks
from adweave.storage import Location
from tests.comparison import assert_matches_sql
from tests.rows import to_multiset, campaign_row, day, get_parquet_mtimes

KEY = ["ad_group_id", "item"]
SCHEMA = "date date, id bigint, note string"
EXACT_QUERIES = [
    "shopping_refresh_standardised",
    "shopping_refresh_restart",
    "shopping_source_backfill",
    "shopping_incremental_refresh",
    "shopping_merge_changes",
    "shopping_report",
    "shopping_report_custom_settings",
    "shopping_current",
    "ad_group_weekly_change",
    "campaign_product_overlap",
    "product_dimension",
    "product_launch_cohorts",
    "top_products",
    "wasted_product_spend",
    "product_spend_concentration",
    "campaign_shopping_reconciliation",
    "campaign_refresh_partition_override",
    "metric_restatements",
]
APPROXIMATE_QUERIES = [
    "approx_product_reach",
    "product_segments",
    "product_title_matching",
    "approx_cpc_quantiles",
]


@pytest.fixture
def dealt_tasks(monkeypatch):
    """Treat a few hundred rows as a large input and record the task count each time versions are repartitioned."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    monkeypatch.setattr("adweave.sinks.table.MAX_ROWS_OF_SMALL_CHANGE", 0)
    task_counts = []
    original_deal = skew.KeyProfile.deal

    def record_task_count(profile, df):
        task_counts.append(profile.tasks)
        return original_deal(profile, df)

    monkeypatch.setattr(skew.KeyProfile, "deal", record_task_count)
    return task_counts


@pytest.fixture
def versions(spark, monkeypatch):
    """Return 3 loads x 40 items x 1,000 ad groups in two 60,000-row partitions, targeting 10,000 rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    columns = (
        "id div 120 AS ad_group_id",
        "id div 3 AS item",
        f"id % 3 AS {RUNTIME}",
        f"id AS {BATCH_ID}",
    )
    return spark.range(120_000, numPartitions=2).selectExpr(*columns)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        Location(spark, tmp_path / "table"),
        StructType.fromDDL(SCHEMA),
        key=["date", "id"],
    )


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_exact_queries_match_sql_when_versions_are_repartitioned(
    spark, awkward_dir, dealt_tasks, name
):
    query = discover_queries()[name]
    reference_sql = getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper()
    )
    assert_matches_sql(query(spark, awkward_dir), reference_sql, awkward_dir)
    assert max(dealt_tasks) > 1


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_run_on_repartitioned_versions(
    spark, awkward_dir, dealt_tasks, name
):
    assert discover_queries()[name](spark, awkward_dir).collect()
    assert max(dealt_tasks) > 1


def test_deduplicate_versions_does_not_sort_before_shuffle(versions, plan_of):
    deduplicated_df = deduplicate_versions(versions, KEY, skew.sample_rows(versions))
    _, before_shuffle = plan_of(deduplicated_df).split("Exchange")
    assert "Sort" not in before_shuffle
    assert to_multiset(deduplicated_df.groupBy(RUNTIME).count()) == {(2, 40_000): 1}


def test_keep_latest_versions_does_not_sort_before_shuffle(versions, plan_of):
    latest_df = keep_latest_versions(versions.union(versions), KEY)
    _, before_shuffle = plan_of(latest_df).split("Exchange")
    assert "Sort" not in before_shuffle and latest_df.columns == versions.columns
    assert to_multiset(latest_df.groupBy(RUNTIME).count()) == {(2, 80_000): 1}


def test_only_hot_ad_groups_are_split_across_tasks(versions):
    df = versions.withColumn(
        "ad_group_id", when(col("ad_group_id") < 500, col("ad_group_id"))
    )
    profile = skew.profile_keys(skew.sample_rows(df), KEY, ["ad_group_id"])
    repartitioned_df = profile.deal(df).withColumn("task", spark_partition_id())
    assert (
        max(count for _, count in repartitioned_df.groupBy("task").count().collect())
        < 15_000
    )
    split_df = (
        repartitioned_df.groupBy("ad_group_id")
        .agg(count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
    )
    assert to_multiset(split_df) == {(None, profile.tasks): 1}


def test_hot_key_is_partially_deduplicated_before_shuffle(versions, plan_of):
    df = versions.withColumns(
        {column: when(col(BATCH_ID) < 60_000, col(column)) for column in KEY}
    )
    deduplicated_df = deduplicate_versions(df, KEY, skew.sample_rows(df))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(deduplicated_df),
    )
    assert to_multiset(deduplicated_df, BATCH_ID) == {
        (batch_id,): 1 for batch_id in [*range(2, 60_000, 3), 119_999]
    }


def test_large_merge_range_partitions_existing_rows(spark, table, plan_of):
    existing_df = spark.createDataFrame(
        [(None, None, "old"), (None, 1, "old"), (day(0), 1, "old")], SCHEMA
    )
    incoming_df = spark.createDataFrame(
        [(None, None, "new"), (day(0), 1, "new"), (day(0), 2, "new")], SCHEMA
    )
    retained_df = table._not_replaced(existing_df, incoming_df, 1_000_000)
    assert re.findall(r"Exchange (\w+)", plan_of(retained_df)) == ["rangepartitioning"]
    assert to_multiset(retained_df) == {(None, 1, "old"): 1}


def make_daily_rows(note, ids):
    return [
        (date, row_id, note) for date in [None, *map(day, range(19))] for row_id in ids
    ]


def test_small_partitions_are_upserted_without_sampling(
    spark, table, plan_of, monkeypatch
):
    table.replace(
        spark.createDataFrame(
            [*make_daily_rows("old", [None, 3]), (day(30), 1, "old")], SCHEMA
        )
    )
    untouched_mtimes = get_parquet_mtimes(table.location / f"date={day(30)}")
    new_rows = [*make_daily_rows("new", [2, None]), (day(40), 1, "new")]
    incoming_df = spark.createDataFrame(new_rows, SCHEMA)
    monkeypatch.setattr("adweave.sinks.table.MAX_ROWS_OF_SMALL_CHANGE", 0)
    monkeypatch.setattr(
        type(incoming_df),
        "repartitionByRange",
        lambda *_: pytest.fail("The rows were sampled."),
    )

    for _ in range(2):
        assert table.upsert(incoming_df) == len(new_rows)
        assert to_multiset(table.read()) == dict.fromkeys(
            [*new_rows, *make_daily_rows("old", [3]), (day(30), 1, "old")], 1
        )
    assert [row.id for row in table.read([None]).collect()] == [None, 2, 3]
    assert (
        untouched_mtimes
        and untouched_mtimes.items() <= get_parquet_mtimes(table.location).items()
    )
    retained_df = table._not_replaced(
        table.read(), incoming_df, len(new_rows), table.partitions_of(incoming_df)
    )
    assert plan_of(retained_df).count("Exchange") == 1


def test_merge_splits_large_existing_partition_by_range(
    spark, table, plan_of, monkeypatch
):
    monkeypatch.setattr("adweave.sinks.table.MAX_ROWS_OF_SMALL_CHANGE", 0)
    table.replace(
        spark.range(8000).withColumns({"date": lit(day(0)), "note": lit("old")})
    )
    incoming_df = spark.createDataFrame(make_daily_rows("new", [1]), SCHEMA)
    retained_df = table._not_replaced(
        table.read(), incoming_df, 20, table.partitions_of(incoming_df)
    )
    assert re.findall(r"Exchange (\w+)", plan_of(retained_df)) == ["rangepartitioning"]
    table.upsert(incoming_df)
    assert to_multiset(table.read(), "note") == {("old",): 7999, ("new",): 20}
    assert len(get_parquet_mtimes(table.location / f"date={day(0)}")) > 1


@pytest.mark.parametrize(
    ("sizes", "tasks"),
    [
        (
            {"é": 1, "b": 5, "a": 2, "": 1, None: 2, "c": 2},
            {None: 0, "": 0, "a": 1, "b": 2, "c": 3, "é": 3},
        ),
        ({"a": 1, None: 3}, {None: 0, "a": 1}),
        ({None: 1}, {None: 0}),
    ],
)
def test_adjacent_partitions_share_a_task_up_to_target_size(spark, sizes, tasks):
    df = spark.createDataFrame(
        [(note,) for note in Counter(sizes).elements()], "note string"
    )
    repartitioned_df = assign_partitions_to_tasks(df, "note", sizes, share=3)
    assert set(
        to_multiset(repartitioned_df.select("note", spark_partition_id()))
    ) == set(tasks.items())


def test_write_parallelism_follows_row_count_for_compressible_data(
    spark, table, monkeypatch
):
    monkeypatch.setattr("adweave.sinks.table.ROWS_PER_WRITER", 500)
    df = spark.range(8000).withColumns({"date": lit(day(0)), "note": lit("")})
    assert table.upsert(df) == 8000
    assert len(get_parquet_mtimes(table.location)) == 16


def test_change_detection_does_not_broadcast(spark, plan_of):
    before_df, after_df = (
        spark.range(size).withColumn("clicks", lit(1)) for size in (10, 11)
    )
    changes_df = get_changed_rows(before_df, after_df, ["id"], ["clicks"])
    assert "Broadcast" not in plan_of(changes_df)
    assert to_multiset(changes_df, "id") == {(10,): 1}


def test_interrupted_write_shuffles_only_written_partitions(
    warehouse_of, target, monkeypatch
):
    warehouse = warehouse_of(
        campaign_raw=[campaign_row(day(offset)) for offset in range(4)]
    )
    settings = build_settings(CAMPAIGN, currency_conversion=False)
    refresh(warehouse, target, None, settings, FIRST_RUN)
    shuffled_row_counts = []
    original_clustered = PartitionedTable._clustered

    def record_row_count(table, df, *args):
        shuffled_row_counts.append(df.count())
        return original_clustered(table, df, *args)

    monkeypatch.setattr(PartitionedTable, "_clustered", record_row_count)
    rehearse_restart(warehouse, target, None, settings, SECOND_RUN)
    assert shuffled_row_counts == [2, 4]
    assert to_multiset(target.table(CAMPAIGN).read(), "_run_id") == {
        (SECOND_RUN.id,): 4
    }


def test_key_lookup_filters_unrelated_clusters_before_shuffle(
    spark, table, plan_of, session_settings, monkeypatch
):
    monkeypatch.setattr("adweave.sinks.table.MAX_ROWS_OF_SMALL_CHANGE", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    clustered_table = PartitionedTable(
        table.location, table.schema, key=table.schema.names, cluster_by=["date", "id"]
    )
    shared_rows = [(None, None, None), (day(0), 1, "a")]
    clustered_table.replace(
        spark.createDataFrame(
            [*shared_rows, (day(0), 1, "b"), (day(0), 2, "a")], SCHEMA
        )
    )
    matched_df = clustered_table.read_rivals(
        spark.createDataFrame([*shared_rows, *shared_rows, (day(0), 3, "a")], SCHEMA)
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan_of(matched_df),
    )
    assert to_multiset(matched_df) == dict.fromkeys(shared_rows, 1)


def test_small_batch_key_lookup_skips_count_and_filters_unrelated_clusters(
    spark, table, plan_of, session_settings, monkeypatch
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    clustered_table = PartitionedTable(
        table.location, table.schema, key=table.schema.names, cluster_by=["date", "id"]
    )
    shared_rows = [(None, None, None), (day(0), None, ""), (day(0), 1, "a")]
    clustered_table.replace(
        spark.createDataFrame(
            [*shared_rows, (day(0), 1, "b"), (day(0), 2, "a")], SCHEMA
        )
    )
    incoming_df = spark.createDataFrame(
        [*shared_rows, *shared_rows, (day(0), 3, "a")], "date date, id int, note string"
    )
    monkeypatch.setattr(
        type(incoming_df),
        "count",
        lambda _: pytest.fail("The rows were counted again."),
    )
    matched_df = clustered_table.read_rivals(incoming_df)
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan_of(matched_df),
    )
    assert to_multiset(matched_df) == dict.fromkeys(shared_rows, 1)
    assert not to_multiset(clustered_table.read_rivals(incoming_df.limit(0)))


def test_large_merge_keeps_rows_with_same_id_adjacent(spark, table, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    existing_df = spark.createDataFrame(
        [(day(offset), item, "old") for offset in range(3) for item in (1, 2)], SCHEMA
    )
    retained_df = table._not_replaced(
        existing_df, spark.createDataFrame([(day(1), 2, "new")], SCHEMA), 1_000_000
    )
    assert [row.id for row in retained_df.collect()] == [1, 1, 1, 2, 2]


@pytest.mark.parametrize("write", ["replace", "upsert", "append"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table, write):
    getattr(table, write)(spark.createDataFrame([(day(0), 1, "")], SCHEMA))
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        table.upsert(spark.createDataFrame([(day(1), 1, "")], SCHEMA))
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert [
        path.suffixes[-2] for path in sorted(get_parquet_mtimes(table.location))
    ] == [".zstd", ".snappy"]

from dataclasses import replace

import pytest
from pyspark.sql.functions import transform

from adweave import (
    CAMPAIGN,
    CAMPAIGN_JSON,
    SHOPPING_JSON,
    FolderWarehouse,
    MetastoreWarehouse,
    Settings,
)
from adweave.errors import NoSourcesError
from adweave.plans.current import current_campaigns, load_current_products
from adweave.plans.presets import build_settings
from adweave.plans.unify import flatten
from adweave.sources import warehouse as warehouse_module
from tests.comparison import assert_same_rows
from tests.rows import as_json, to_multiset, campaign_row, runtime, shopping_row, values

NON_MATCHING_TABLES = [
    "lake.raw.Acme_US_AdFeed_campaign_budget",
    "lake.raw.Acme_US_OtherFeed_campaign",
    "lake.RAW.Acme_US_AdFeed_campaign",
    "sandbox.raw.Acme_US_AdFeed_campaign",
]


@pytest.fixture
def table(warehouse_of):
    """Return a raw source table containing a single row with 7 clicks."""
    return (
        warehouse_of(campaign_raw=[campaign_row(clicks=7)])
        .table("campaign_raw")
        .drop("source_table")
    )


def without_tracking(df):
    records = transform(
        "campaign", lambda record: record.dropFields("url_custom_parameters")
    )
    return df.withColumn("campaign", records)


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_reads_only_matching_tables_regardless_of_inline_limit(
    warehouse_of, monkeypatch, inline_limit
):
    monkeypatch.setattr(warehouse_module, "MAX_INLINE_SOURCES", inline_limit)
    rows = [campaign_row(store=store) for store in ("US", "CA", "DE")]
    warehouse = warehouse_of(
        campaign_raw=rows
        + [campaign_row(source_table=name) for name in NON_MATCHING_TABLES]
    )
    assert to_multiset(warehouse.read(CAMPAIGN), "brand", "store") == {
        ("Acme", "US"): 1,
        ("Acme", "CA"): 1,
        ("Acme", "DE"): 1,
    }


def test_raises_descriptive_error_when_no_table_matches(spark, warehouse_of, tmp_path):
    for warehouse in (
        warehouse_of(also_listed=NON_MATCHING_TABLES),
        FolderWarehouse(spark, str(tmp_path)),
    ):
        with pytest.raises(NoSourcesError, match="lake.raw matches '%adfeed%campaign'"):
            warehouse.read(CAMPAIGN)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_handles_empty_and_nested_folders_special_characters_and_schema_drift(
    spark, table, tmp_path, file_format
):
    schema_dir = tmp_path / "a root" / "lake" / "raw"
    table.write.save(str(schema_dir / "Acme_US_AdFeed_campaign"), file_format)
    without_tracking(table).write.save(
        str(schema_dir / "Å+B [50%]_ca_ADFEED_CAMPAIGN" / "2024" / "01"), file_format
    )
    (schema_dir / "Idle_DE_AdFeed_campaign").mkdir()
    (schema_dir / "Acme_US_AdFeed_campaign_old").mkdir()
    # Deliberately not a data file: scanning this folder would fail the read.
    (schema_dir / "Acme_US_AdFeed_campaign_old" / "part-0").write_text("unreadable")

    warehouse = FolderWarehouse(spark, str(tmp_path / "a root"), file_format)
    assert values(warehouse.matching_tables(CAMPAIGN), "store") == ["DE", "US", "ca"]
    flattened_df = flatten(warehouse.read(CAMPAIGN), CAMPAIGN)
    assert to_multiset(flattened_df, "brand", "store", "clicks") == {
        ("Acme", "US", 7): 1,
        ("Å+B [50%]", "ca", 7): 1,
    }


def test_folder_warehouse_reads_json_encoded_columns(spark, warehouse_of, tmp_path):
    stacked = warehouse_of(campaign_raw_json=[as_json(campaign_row())])
    df = stacked.table("campaign_raw_json").drop("source_table")
    df.write.parquet(f"{tmp_path}/vault/raw/Acme_US_AdFeed_campaign")
    warehouse = FolderWarehouse(spark, str(tmp_path))
    settings = Settings(source_catalog="vault")
    assert to_multiset(warehouse.read(CAMPAIGN_JSON, settings)) == to_multiset(
        stacked.read(CAMPAIGN_JSON, settings)
    )


def test_discovers_tables_in_session_catalog(spark, table):
    spark.sql("CREATE SCHEMA landing")
    table.write.saveAsTable("landing.Acme_US_AdFeed_campaign")
    without_tracking(table).drop("landed_at").write.saveAsTable(
        "landing.Zeta_UK_AdFeed_campaign", format="orc"
    )
    table.write.saveAsTable("landing.Acme_US_AdFeed_campaign_budget")
    raw = MetastoreWarehouse(spark).read(
        CAMPAIGN, Settings(source_catalog="spark_catalog", source_schema="landing")
    )
    assert to_multiset(flatten(raw, CAMPAIGN), "brand", "store", "clicks") == {
        ("acme", "us", 7): 1,
        ("zeta", "uk", 7): 1,
    }


def test_catalog_tables_use_original_names_and_tag_overrides(spark, table):
    warehouse = MetastoreWarehouse(spark)
    settings = Settings(source_catalog="spark_catalog", source_schema="renamed")
    with pytest.raises(NoSourcesError):
        warehouse.read(CAMPAIGN, settings)
    spark.sql("CREATE SCHEMA renamed")
    for name in ("first", "zeta_uk_adfeed_campaign"):
        table.write.saveAsTable(f"renamed.{name}")
    spark.sql(
        "ALTER TABLE renamed.first SET TBLPROPERTIES ('adweave.original_name' = 'Big-Co_US_AdFeed_campaign')"
    )
    raw = warehouse.read(
        CAMPAIGN,
        replace(settings, table_tags={"zeta_uk_adfeed_campaign": {"brand": "ZETA"}}),
    )
    assert to_multiset(raw, "brand", "store") == {
        ("Big-Co", "US"): 1,
        ("ZETA", "uk"): 1,
    }


def test_json_rows_with_non_numeric_ids_are_logged_or_quarantined(
    warehouse_of, target, caplog
):
    warehouse = warehouse_of(
        campaign_raw_json=[
            as_json(campaign_row()),
            as_json(campaign_row(campaign_id="x")),
        ]
    )
    settings = build_settings(CAMPAIGN_JSON)
    quarantine = target.quarantine(CAMPAIGN_JSON)
    assert (
        current_campaigns(warehouse, settings).count() == 1
        and "Left out 1 raw campaign rows" in caplog.text
    )
    current_campaigns(warehouse, settings, quarantine)
    assert to_multiset(quarantine.read().selectExpr("inline(faults)")) == {
        ("campaign", "bad_value"): 1
    }


def test_supports_custom_loader_column_prefix(spark, table, tmp_path):
    renamed_df = table.toDF(
        *(column.replace("_loader", "_fetcher") for column in table.columns)
    )
    renamed_df.write.parquet(f"{tmp_path}/lake/raw/Acme_US_AdFeed_campaign")
    current_df = current_campaigns(
        FolderWarehouse(spark, str(tmp_path)), Settings(loader="fetcher")
    )
    assert to_multiset(current_df, "clicks", "_loader_batch_runtime") == {
        (7, runtime(1)): 1
    }


def test_current_products_match_across_encodings(warehouse_of):
    rows = [
        shopping_row(clicks=1),
        shopping_row(clicks=2, loaded=2),
        shopping_row(item=None),
        shopping_row(on=None),
    ]
    warehouse = warehouse_of(
        shopping_raw=rows, shopping_raw_json=[as_json(row) for row in rows]
    )
    typed_df = load_current_products(warehouse)
    json_df = load_current_products(warehouse, build_settings(SHOPPING_JSON))
    assert typed_df.count() == 2
    assert_same_rows(json_df.toArrow(), typed_df.toArrow())

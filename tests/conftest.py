import os
from pathlib import Path

import pytest

from adweave import StackedWarehouse, TargetSchema
from adweave.session import create_local_session
from tests.awkward import write_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data folder at a scale factor large enough to give every query input rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a folder of small edge-case tables with many nulls, ties, duplicates and non-finite values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a folder of empty tables whose source catalog lists sources for every report."""
    reports = ("campaign", "shopping_performance_view")
    sources = [
        f"{catalog}.raw.Acme_US_AdFeed_{report}"
        for catalog in ("lake", "vault")
        for report in reports
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), also_listed=sources)


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from the rows given for each table."""
    return lambda **tables: StackedWarehouse(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def target(spark, tmp_path):
    return TargetSchema.under(spark, str(tmp_path / "target"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Disable Hypothesis timing checks: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the (doc_id, text) pair of every sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return a DataFrame of edge cases: null, empty, very long and duplicate documents."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])

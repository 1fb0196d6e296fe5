"""Check that every built-in query expressible in SQL exactly matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from adweave.query_index import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper(), None
    )
    for name, query in QUERIES.items()
}
QUERIES_TESTED_ELSEWHERE = {
    "approx_product_reach",
    "approx_cpc_quantiles",
    "approx_heavy_campaigns",
    "campaign_spend_forecast",
    "conversion_nowcast",
    "product_conversion_propensity",
    "product_segments",
    "product_title_matching",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Provide a future for each selected test case. Small queries spend most of their time waiting, so they run concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    if name not in QUERIES_TESTED_ELSEWHERE:
        assert_same_rows(
            result, run_sql(STATEMENTS[name], request.getfixturevalue(folder))
        )
    assert result.num_rows > 0 or folder == "empty_dir"

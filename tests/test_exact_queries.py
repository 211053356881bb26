"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import Dataset, assert_same_table, write_table
from tidemark.plans.catalog import discover_queries, load_reference_sql
from tidemark.sources import tables

QUERIES = discover_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
EMPTY_INPUT_ROW_COUNTS = {
    "fraud_rule_backtest": 48,
    "hourly_spend_forecast": 48,
    "watermark_delay_backtest": 6,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_table(Path(table.path(folder)), table, [])
    return Dataset(spark, folder)


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently, since small queries spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            request.getfixturevalue(case["data"]).result_of, QUERIES[case["name"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("data", ["sample", "edge"])
def test_query_matches_reference_sql(request, results, data, name):
    expected = (
        request.getfixturevalue(data)
        .sql(load_reference_sql(QUERIES[name]))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_table(results[data, name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_input(results, data, name):
    assert results[data, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

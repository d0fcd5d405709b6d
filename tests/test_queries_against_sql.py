"""Check that queries match their reference SQL on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillbook.queries.catalog import discover_queries, get_reference_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
EMPTY_INPUT_ROW_COUNTS = {"summary_document": 1, "chart_series": 5}

# Together, these queries cover every lookup join pattern in the library.
QUERIES_WITH_LOOKUPS = [
    "bought_together",
    "cross_sell_suggestions",
    "customer_invoice_anomalies",
    "delivery_audit",
    "merge_invoice_revisions",
    "product_amount_anomalies",
    "product_identity_groups",
    "rejected_lines",
    "return_matches",
    "rules_by_country",
    "segment_top_products",
]
NO_BROADCAST_CONF = {
    "spark.tillbook.broadcastBytes": "-1",
    "spark.tillbook.hotKeyRows": "20",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single small job leaves cores idle."""

    def run_query(name: str, data_dir: str, settings: dict[str, str]):
        session = spark.newSession() if settings else spark
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    def submit_query(name: str, tables: str, settings: dict[str, str] | None = None):
        return pool.submit(
            run_query, name, request.getfixturevalue(tables), settings or {}
        )

    pool = ThreadPoolExecutor(6)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {item.nodeid: submit_query(**item.callspec.params) for item in selected_tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results):
    return results[request.node.nodeid].result()


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, result, tables, name):
    assert_matches_sql(
        result, get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert result.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
@pytest.mark.parametrize("tables, settings", [("odd_dir", NO_BROADCAST_CONF)])
def test_query_matches_reference_sql_with_salted_joins(
    request, result, tables, settings, name
):
    assert_matches_sql(
        result, get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITH_SQL))
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(result, tables, name):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatelog.catalog import discover_queries, load_sql_statement
from tests.awkward import build_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rows import write_tables

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if load_sql_statement(name)
}

# Streaming jobs run against the edge-case tables in their own tests, which also inject a crash.
CASES = [(name, "sample") for name in QUERIES]
CASES += [(name, "awkward") for name in QUERIES if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def folders(sample_tables, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )
    return {"sample": sample_tables, "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since small queries leave most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], load_sql_statement(name))
    assert expected.num_rows or data == "awkward"
    assert_same_rows(results[name, data].result(), expected)

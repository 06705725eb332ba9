"""Compare every named query with its independent reference implementation on four kinds of input."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.awkward import write_edge_case_tables
from tests.expectations import QUERIES, assert_query_result
from tests.support.build import write_tables
from tests.support.compare import collect_rows
from tests.support.settings import simulate_large_tables
from tests.support.tables import Tables

# On empty input, the nightly job must fail rather than truncate the warehouse tables.
QUERIES_REQUIRING_INPUT = ("daily_warehouse_load", "daily_logistics_load")


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_large", "empty"]
)
def case(request):
    return request.param


@pytest.fixture(scope="module")
def tables(request, spark, case, tmp_path_factory):
    if case == "sample":
        return Tables(request.getfixturevalue("data_root") / "sf0.01")
    folder = tmp_path_factory.mktemp(case)
    return (
        write_tables(folder)
        if case == "empty"
        else write_edge_case_tables(folder, seed=case)
    )


@pytest.fixture(scope="module")
def results(request, spark, case, tables):
    """Map each selected query name to a future for its rows.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    names = [
        test.callspec.params["name"]
        for test in tests
        if test.callspec.params["case"] == case
    ]

    def run_query(name):
        return collect_rows(QUERIES[name](spark, tables.folder))

    settings = (
        simulate_large_tables(spark) if case == "awkward_as_if_large" else nullcontext()
    )
    with settings:
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(case, tables, results, name):
    if case == "empty" and name in QUERIES_REQUIRING_INPUT:
        assert isinstance(results[name].exception(), LookupError)
        return
    rows = results[name].result()
    assert rows or case == "empty"
    assert_query_result(name, tables, rows)

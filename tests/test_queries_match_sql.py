"""Check that each query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from tests.background import run_ahead
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from visitmill.plans import (
    exports,
    exports_sql,
    pages,
    pages_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    visitors,
    visitors_sql,
)

MODULES = {
    reports: reports_sql,
    traffic: traffic_sql,
    pages: pages_sql,
    visitors: visitors_sql,
    exports: exports_sql,
    streams: streams_sql,
}
CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    def prepare_query(name: str, data: str):
        data_dir = request.getfixturevalue(data)
        return lambda: CASES[name][0](spark, data_dir).toArrow()

    with run_ahead(request, test_query_matches_sql, prepare_query) as get_result:
        yield get_result


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(request, result_of, name, data):
    columns, expected = run_sql(CASES[name][1], request.getfixturevalue(data))
    actual = result_of(request)
    assert actual.column_names == columns
    assert_same_rows(collect_sorted_rows(actual), expected)
    assert expected or data == "empty_dir"

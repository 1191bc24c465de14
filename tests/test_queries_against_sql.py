"""Test that every deterministic query matches its DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from inspect import getmodule

import pytest

from secondbite.queries import (
    explanations,
    explanations_sql,
    features,
    features_sql,
    files,
    files_sql,
    labels,
    labels_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    override_spark_conf,
)

SQL_MODULES = {
    profiles: profiles_sql,
    features: features_sql,
    labels: labels_sql,
    files: files_sql,
    scores: scores_sql,
    explanations: explanations_sql,
    streams: streams_sql,
}

QUERIES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getmodule(query) is module and hasattr(sql_module, name.upper())
}

SCENARIOS = {
    "sample_data": ("folder", {}),
    "awkward_data_with_large_data_plans": (
        "awkward_folder",
        LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    ),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Run the selected queries concurrently, since each uses only one core on small data."""
    fixture_name, spark_conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_query(name):
        query, sql = QUERIES[name]
        result_df = query(spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow(), run_sql(data_dir, sql)

    with override_spark_conf(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    plan, actual, expected = runs[name].result()

    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_same_rows(actual, expected)

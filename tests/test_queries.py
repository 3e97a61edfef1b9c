"""Test the built-in queries against their SQL definitions and check their execution plans."""

import re

import pytest

from cellarflow.cli import get_query_registry
from cellarflow.plans import sql
from tests.support import NO_BROADCAST, plan_of, run_all, settings, stored_tables

QUERIES = get_query_registry()
QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if name in sql.names()
}
FORBIDDEN_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def sample_run(spark, sample_dir):
    with stored_tables(spark) as intermediate_dfs:
        return run_all(spark, QUERIES, sample_dir), intermediate_dfs


@pytest.fixture(scope="module")
def on_sample(sample_run):
    return sample_run[0]


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    with settings(spark, NO_BROADCAST):
        return run_all(spark, QUERIES_WITH_SQL, odd_dir)


@pytest.fixture(scope="module")
def on_nothing(spark, empty_dir):
    return run_all(spark, QUERIES, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_on_sample_data_without_forbidden_plan_nodes(
    on_sample, name
):
    df, rows = on_sample[name].result()
    assert len(rows) and not FORBIDDEN_PLAN_NODES.search(plan_of(df))


def test_intermediate_tables_have_no_forbidden_plan_nodes(sample_run):
    _, intermediate_dfs = sample_run
    assert len(intermediate_dfs) > len(QUERIES) and not [
        plan
        for plan in map(plan_of, intermediate_dfs)
        if FORBIDDEN_PLAN_NODES.search(plan)
    ]


@pytest.mark.parametrize("name", ["catalog_attribute_shift", "bridge_coverage"])
def test_unused_description_column_is_pruned(on_sample, name, capsys):
    on_sample[name].result().table.explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert any("variety" in scan for scan in scans) and not any(
        "description" in scan for scan in scans
    )

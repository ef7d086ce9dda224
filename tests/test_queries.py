"""Catalogue queries compared with their reference SQL."""

import pytest

from keelmoss.queries import catalogue
from keelmoss.queries.sql import list_sql_results, build_statement
from keelmoss.sources.scratch import materialise
from tests.builders import precompute_results
from tests.comparison import assert_matches_sql

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_results()]


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    yield from precompute_results(
        request, lambda name: materialise(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(on_awkward_data, awkward_dir, name):
    assert_matches_sql(
        on_awkward_data[name].result(), build_statement(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_duplicates_on_edge_case_data(
    on_awkward_data, name
):
    assert not on_awkward_data[name].result().toPandas().duplicated().any()


@pytest.mark.parametrize(
    "name", ["build_vessels", "build_events", "build_environmental", "build_scores"]
)
def test_stages_match_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), build_statement(name), sample_dir
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

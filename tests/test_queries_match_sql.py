"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barflow.queries.catalog import all_queries
from barflow.queries.plain_sql import sql_for
from barflow.schemas import FEATURE_COLUMNS
from tests.compare import assert_same_rows, run_sql
from tests.made_up import shrink_blocks

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_for(query)]


def run_queries_concurrently(request, spark, tables_dir: str):
    """Run the queries for a class's selected tests concurrently, as one query on small tables leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, tables_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def standard_results(request, spark, tables):
    yield from run_queries_concurrently(request, spark, tables)


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_tables):
    with pytest.MonkeyPatch.context() as patch:
        shrink_blocks(patch)
        yield from run_queries_concurrently(request, spark, odd_tables)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_tables):
    yield from run_queries_concurrently(request, spark, empty_tables)


class TestStandardTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, standard_results, tables, name):
        assert_same_rows(
            standard_results[name].result(), run_sql(sql_for(QUERIES[name]), tables)
        )


class TestOddRowsWithEveryHotKeySplit:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, odd_results, odd_tables, name):
        expected = run_sql(sql_for(QUERIES[name]), odd_tables)
        assert expected.num_rows
        assert_same_rows(odd_results[name].result(), expected)


class TestEmptyTables:
    @pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"define_sql_tables"}))
    def test_handles_empty_input(self, empty_results, name):
        expected = (
            [(feature, 0, 0.0, None) for feature in FEATURE_COLUMNS]
            if name == "feature_importance"
            else []
        )
        assert [
            tuple(row.values()) for row in empty_results[name].result().to_pylist()
        ] == expected

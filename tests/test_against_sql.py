"""Tests comparing each query that has an exact SQL equivalent with that SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import create_df_from_tuples
from tests.comparison import assert_matches_sql
from vacancymill.catalog import QUERIES
from vacancymill.operators.ordered import MIN_SLICE_ROWS
from vacancymill.sql_text import load_sql, list_sql_files

QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_sql_files().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - list_sql_files().keys())


@pytest.fixture(scope="module", params=["supplied", "awkward", "vacant"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, request, tables) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(tables)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def run_comparison(query_name: str) -> int:
        return assert_matches_sql(
            QUERIES[query_name](spark, data_dir), load_sql(query_name), data_dir
        )

    if tables == "awkward":
        spark.conf.set(MIN_SLICE_ROWS, "4")
    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(run_comparison, case["name"])
        for case in selected_cases
        if case["tables"] == tables
    }
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(MIN_SLICE_ROWS)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, vacant, name):
    assert QUERIES[name](spark, vacant).collect() == []


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 2 AS n",
        "SELECT 1 AS m",
        "SELECT 1::BIGINT AS n",
        "SELECT unnest([1, 1]) AS n",
    ],
)
def test_comparison_detects_value_schema_and_row_count_mismatches(
    spark, vacant, statement
):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            create_df_from_tuples(spark, "n int", [(1,)]), statement, vacant
        )

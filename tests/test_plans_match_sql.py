"""Compare each query with its reference SQL, where defined, on realistic, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from visitsift.plans.catalog import Query, named_queries


def statement_of(query: Query) -> str | None:
    """Return the SQL constant named after the query in its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", list(filter(statement_of, named_queries().values())))
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(statement_of(query), data_dir)
    assert expected or tables == "empty_tables"
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "other",
    [
        [{"a": 1, "b": [0.5]}],
        [{"a": 1, "b": [0.5]}, {"a": 1, "b": [0.5]}],
        [{"a": 1, "b": [0.50001]}, {"a": None, "b": None}],
        [{"a": 1.0, "b": [0.5]}, {"a": None, "b": None}],
        [{"a": 1, "c": [0.5]}, {"a": None, "c": None}],
    ],
)
def test_assert_same_rows_detects_mismatches_and_ignores_row_order(other):
    rows = [{"a": 1, "b": [0.5]}, {"a": None, "b": None}]
    assert_same_rows(rows, rows[::-1])
    with pytest.raises(AssertionError):
        assert_same_rows(rows, other)

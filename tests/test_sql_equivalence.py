"""Check each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from fleetvitals.sql import equivalent_sql, queries_with_sql
from tests.comparison import assert_matches_sql, assert_same_rows

CASES = [
    (dataset, package, query_name)
    for dataset in ("sample", "awkward", "empty")
    for package in ("plans", "streaming", "operators", "models")
    for query_name in queries_with_sql(package)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because each uses only one core."""

    def compare(data_dir, package, query_name):
        query = getattr(import_module(f"fleetvitals.{package}.queries"), query_name)
        assert_matches_sql(
            query(spark, data_dir), equivalent_sql(package, query_name), data_dir
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == test_query_returns_what_its_sql_states.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(compare, request.getfixturevalue(case[0]), *case[1:])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_what_its_sql_states(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize(
    "wrong",
    [
        [("a", 1.0)],
        [("a", 1.0)] * 3,
        [("a", 1.0), ("a", None)],
        [("a", 1.0), ("a", 1.000001)],
    ],
)
def test_assert_same_rows_raises_on_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [("a", 1.0), ("a", 1.0)])

"""Tests that all queries run on edge-case and empty tables, and exact ones match reference SQL."""

import pytest

from footfall.storage.scratch import materialize
from tests.compare import assert_same_table, run_sql
from tests.queries import QUERIES, SQL_STATEMENTS, run_concurrently

CASES = [(name, "medium_data") for name in SQL_STATEMENTS] + [
    (name, data) for data in ("odd_data", "empty_data") for name in QUERIES
]

# Physical plan operators that do not scale to large datasets.
UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def assert_scalable(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check the plans of intermediate writes, since they do not appear in a query's final plan."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def get_checked_writer(df):
        assert_scalable(df._jdf.queryExecution().sparkPlan().toString())
        return get_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(get_checked_writer))
        with pytest.raises(AssertionError):
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    def run_query(case):
        name, data_dir = case
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    case_keys = [(params["name"], params["data"]) for params in selected_params]
    cases = {
        (name, data): (name, request.getfixturevalue(data)) for name, data in case_keys
    }
    yield from run_concurrently(run_query, cases)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(name, data, outcomes, request):
    table, plan = outcomes[name, data].result()
    assert_scalable(plan)
    assert table.num_rows > 0 or data == "empty_data"
    if name in SQL_STATEMENTS:
        assert_same_table(
            table, run_sql(request.getfixturevalue(data), SQL_STATEMENTS[name])
        )

"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pyarrow as pa
import pytest

from skyledger.catalog import QUERIES
from skyledger.runtime.scratch import scratch_space
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Jobs whose rarer cases, such as long chains and full top-10 rankings, need more data than `awkward_lake` provides.
EXTENDED_DATA_QUERIES = [
    "hub_flights_with_weather",
    "schedule_history",
    "worst_delays",
    "knock_on_delay_chains",
    "fewest_legs_from_hubs",
    "route_year_over_year",
]


def assert_plan_scales(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    return df


@pytest.fixture(scope="module", autouse=True)
def checked_plans(spark):
    """Check the plan of every written or checkpointed DataFrame, since a job's final plan is often just a scan."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    with mock.patch.multiple(
        df_class,
        write=property(lambda df: original_write(assert_plan_scales(df))),
        checkpoint=lambda df: original_checkpoint(assert_plan_scales(df)),
    ):
        yield


def test_plan_check_runs_on_write_and_checkpoint(spark):
    for operation in (lambda df: df.write, lambda df: df.checkpoint()):
        with pytest.raises(AssertionError):
            operation(spark.range(2).crossJoin(spark.range(2)))


def check(spark, name, lake):
    expected = run_sql(get_reference_sql(name), lake)
    assert expected.num_rows, "the comparison would prove nothing"
    with scratch_space(spark):
        result_df = QUERIES[name](spark, lake)
        assert_same_rows(result_df, expected)
    assert_plan_scales(result_df)


class TestOnAwkwardData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_lake):
        """Run the selected jobs concurrently, since small jobs are dominated by single-threaded query planning."""
        selected_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with ThreadPoolExecutor(6) as pool:
            yield {
                name: pool.submit(check, spark, name, awkward_lake)
                for name in selected_names
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", EXTENDED_DATA_QUERIES)
def test_matches_reference_sql_on_standard_data_without_auto_broadcast(
    spark, lake, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    check(spark, name, lake)


@pytest.mark.parametrize(
    "wrong",
    [
        {"id": [1, 3], "value": [0.5, None]},
        {"id": [1, 2], "value": [0.5001, None]},
        {"id": [1, 2], "value": [0.5, float("nan")]},
        {"id": [1, None], "value": [0.5, None]},
        {"id": [1.0, 2.0], "value": [0.5, None]},
        {"id": [1, 2, 2], "value": [0.5, None, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table(wrong), pa.table({"id": [1, 2], "value": [0.5, None]})
        )

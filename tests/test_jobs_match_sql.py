"""Tests that every job with reference SQL matches its output and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from plumbline.plans.catalog import all_jobs
from plumbline.plans.sql import has_sql
from plumbline.sources.workspace import materialize
from tests.support import assert_same_rows, get_physical_plan, stated

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if has_sql(name)}
DISALLOWED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_plan_scales(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in DISALLOWED_OPERATORS if operator in plan]


def check(spark, name, data_dir):
    result_df = JOBS_WITH_SQL[name](spark, data_dir)
    assert_plan_scales(result_df)
    assert_same_rows(result_df, stated(name, data_dir))


@pytest.fixture(scope="module")
def written_plans_are_checked():
    """Check every write's plan, including micro-batches, since writes run most of a job's work."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_plan_scales(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, written_plans_are_checked):
    """Run the selected checks concurrently, since scheduling latency dominates small jobs."""
    items = [item for item in request.session.items if "checks" in item.fixturenames]
    selected_cases = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(f"{case['data']}_dir")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_plan_check_detects_materialized_cross_join(spark, written_plans_are_checked):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))

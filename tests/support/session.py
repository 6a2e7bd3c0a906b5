import re
from contextlib import contextmanager
from unittest import mock

import pytest

from gatetally.storage import files


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(number, after_marker=False):
    """Inject a failure at the ``number``-th commit and assert that the block raises it.

    The failure occurs once the commit's data is written, either before or after its marker is created.
    """
    create_marker, commits = files.create_marker, []

    def inject_failure(spark, path):
        commits.append(path)
        if len(commits) < number or after_marker:
            create_marker(spark, path)
        if len(commits) == number:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(files, "create_marker", inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def plans_run(spark):
    """Capture the physical plans of the queries run in the block as text. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return [recent.apply(index) for index in range(recent.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_executions()
        if execution.executionId() > baseline_id
    ]


def find_table_scans(plans, table: str) -> list[str]:
    """Return the description of each file scan node whose location contains ``table``."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [
        node
        for node in nodes
        if re.search(rf"^Location: .*{table}", node, re.MULTILINE)
    ]


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

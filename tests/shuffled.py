"""Helpers for reading a job's shuffle metrics from its executed plans."""

import pytest
from pyspark.sql import DataFrameWriter


def get_executed_plan_nodes(df):
    """Run a query and return the nodes of its final physical plan. Reused nodes are listed once."""

    def walk_plan(node):
        yield node
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk_plan(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def shuffles(df):
    """Run a query and return the partition sizes in bytes for each shuffle stage."""
    stages = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    return [list(stage.mapStats().get().bytesByPartitionId()) for stage in stages]


def collect_job_shuffles(job, df):
    """Return the :func:`shuffles` of ``job(df)`` and of every intermediate table it writes."""
    write_shuffles = []
    original_init = DataFrameWriter.__init__

    def instrumented_init(writer, output_df):
        write_shuffles.extend(shuffles(output_df))
        original_init(writer, output_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", instrumented_init)
        result_df = job(df)
    return write_shuffles + shuffles(result_df)

"""Helpers for measuring a DataFrame's cost from its executed plan metrics."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def _walk_plan(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def sum_plan_metric(df, node_prefix, metric):
    """Execute the DataFrame and sum `metric` over plan nodes whose name starts with `node_prefix`."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (node for node in nodes if node.nodeName().startswith(node_prefix))
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def count_shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df):
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


@contextmanager
def measure_writes(measure):
    """Yield a list that records `measure(df)` for each DataFrame written as Parquet in the block."""
    measurements = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        measurements.append(measure(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield measurements

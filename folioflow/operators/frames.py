"""Helpers for controlling how Spark plans and evaluates DataFrames."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, struct

_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    With `withColumns`, the optimizer would inline each expression into every filter on it and push
    the copies down to the scan. A generator blocks this pushdown, even if it yields only one row.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, inline(array(computed_struct)))


def build_pushdown_filter(
    df: DataFrame, column: str, max_listed: int = 1_000
) -> Column:
    """Build a Parquet pushdown predicate that matches at least the values of `column` in `df`.

    Uses an IN list for up to `max_listed` distinct values, and a min/max range otherwise.
    """
    distinct_values = [
        row[0] for row in df.select(column).distinct().take(max_listed + 1)
    ]
    if len(distinct_values) > max_listed:
        bounds = df.agg(F.min(column), F.max(column)).first()
        return col(column).between(*bounds) | isnull(column)
    in_filter = col(column).isin(
        [value for value in distinct_values if value is not None]
    )
    return in_filter | isnull(column) if None in distinct_values else in_filter


@contextmanager
def in_filter_pushdown(spark: SparkSession, max_listed: int = 500) -> Iterator[None]:
    """Temporarily raise the IN filter pushdown threshold so Parquet scans can skip more pages.

    By default Spark pushes down up to ten values, then falls back to a min/max range. Parquet nests
    one predicate per value, so thousands would overflow the stack. An explicitly configured
    threshold is left unchanged.
    """
    with ExitStack() as stack:
        if spark.conf.get(_IN_FILTER_THRESHOLD_KEY, None) is None:
            spark.conf.set(_IN_FILTER_THRESHOLD_KEY, max_listed)
            stack.callback(spark.conf.unset, _IN_FILTER_THRESHOLD_KEY)
        yield


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the files behind a frame put it within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold

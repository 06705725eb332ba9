"""Helpers for running row-wise Python UDFs over Arrow batches."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limits, unless they are explicitly configured.

    Each task holds several off-heap copies of a batch, and text data fills Spark's default 64 MB.
    """
    for key, value in _SMALL_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap the row-wise function `func` in an Arrow UDF with the DDL type `return_type`.

    Inputs are converted one row at a time, so a full batch is never held as Python objects.
    """
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return arrow_udf(apply, spark_type)

"""Named queries: functions of (spark, data_dir) that wire the input tables to operators and jobs.

A query that runs a job gives it a new directory under `spark.checkpoint.dir` and returns the
output that the job wrote there.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folioflow.discovery import get_public_functions
from folioflow.plans import (
    carts,
    catalog,
    classify,
    extraction,
    ingest,
    layout,
    monitoring,
    search,
    shop,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    shop,
    catalog,
    layout,
    extraction,
    ingest,
    search,
    classify,
    carts,
    monitoring,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    return get_public_functions(*_QUERY_MODULES)

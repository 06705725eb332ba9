"""Track the search cache hit rate from the request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from folioflow.operators.monitoring.requests import (
    count_cache_lookups,
    compute_cache_hit_rates,
    extract_cache_lookups,
)
from folioflow.sources.keyed_table import KeyedTable
from folioflow.sources.workspace import materialize
from folioflow.streaming.runner import start_foreach_batch


def _get_seen_requests_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table of search requests seen in each window.

    `window_start` is in epoch seconds because Parquet has no statistics for Spark timestamps.
    """
    schema = "window_start BIGINT, request_id BIGINT, cache_hit BOOLEAN"
    keys = ["window_start", "request_id"]
    return KeyedTable(spark, f"{store_dir}/seen", schema, keys, clustered=True)


def _get_counts_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    schema = "window_start TIMESTAMP, hits BIGINT, misses BIGINT"
    return KeyedTable(spark, f"{store_dir}/counts", schema, ["window_start"])


def read_hit_rates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the hit rate per window, plus the overall rate in a row with a null window."""
    return compute_cache_hit_rates(_get_counts_table(spark, store_dir).read())


def start_hit_rate_stream(
    requests: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts each search exactly once, even with late or duplicate requests.

    A watermark cannot guarantee this, and without one the streaming state would retain every
    request id indefinitely. Requests are deduplicated in a keyed table instead, and the windows
    affected by each micro-batch are recomputed from it.
    """
    seen_table = _get_seen_requests_table(requests.sparkSession, store_dir)
    counts_table = _get_counts_table(requests.sparkSession, store_dir)

    def process_batch(batch_df: DataFrame) -> None:
        epoch_lookups_df = extract_cache_lookups(batch_df).withColumn(
            "window_start", unix_seconds("window_start")
        )
        lookups_df = materialize(epoch_lookups_df)
        if lookups_df.isEmpty():
            return
        seen_table.upsert(lookups_df)
        counts_df = count_cache_lookups(seen_table.read_matching(lookups_df))
        counts_table.upsert(
            counts_df.withColumn("window_start", timestamp_seconds("window_start"))
        )

    return start_foreach_batch(requests, process_batch, checkpoint_dir, poll_interval)

"""Streaming shop analytics: trend alerts and the daily funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from folioflow.operators.shop.alerts import build_alert_records, alerts_to_rows
from folioflow.operators.shop.events import parse_events
from folioflow.operators.shop.facts import merge_daily_funnels, compute_daily_funnel
from folioflow.operators.shop.trends import (
    DEFAULT_RULE,
    TrendRule,
    compute_streaming_sliding_counts,
)
from folioflow.sources.event_log import read_feed_stream
from folioflow.sources.keyed_table import KeyedTable
from folioflow.sources.stores import get_alert_table
from folioflow.sources.tables import FILES_PER_BATCH
from folioflow.sources.workspace import materialize
from folioflow.streaming.runner import start_foreach_batch, start_foreach_batch_with_id

_FUNNEL_SCHEMA = (
    "dt DATE, product_id BIGINT, total_clicks BIGINT, total_cart_additions BIGINT,"
    " total_checkouts BIGINT, total_revenue DOUBLE, conversion_rate DOUBLE"
)


def start_trend_alerts(
    spark: SparkSession,
    feed_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
    rule: TrendRule = DEFAULT_RULE,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream JSON Lines events from a directory and upsert each product's windows as they close.

    Files are processed oldest first. If a backlog's files are not in arrival order (e.g. after a
    bulk copy), set `files_per_batch` to None. Otherwise, one batch would advance the watermark
    past the next batch's events.
    """
    counts = compute_streaming_sliding_counts(
        parse_events(read_feed_stream(spark, feed_dir, files_per_batch)), rule
    )
    alert_rows = alerts_to_rows(build_alert_records(counts))
    return start_foreach_batch(
        alert_rows,
        get_alert_table(spark, alerts_dir).upsert,
        checkpoint_dir,
        poll_interval,
    )


def get_funnel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the funnel table, keyed by date and product."""
    return KeyedTable(spark, path, _FUNNEL_SCHEMA, ["dt", "product_id"], clustered=True)


def start_funnel_stream(
    events: DataFrame,
    funnel_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the funnel table (see `get_funnel_table`), writing only changed rows.

    Events count no matter how late they arrive, so streaming state could never be evicted. The
    counters are stored in the table instead. They are committed together with the batch ID, so a
    batch replayed after a crash is not counted twice, and a stream with a fresh checkpoint
    overwrites them.
    """
    table = get_funnel_table(events.sparkSession, funnel_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(compute_daily_funnel(batch), label="0")
        elif table.versions.label() != str(batch_id):
            batch_funnel = materialize(compute_daily_funnel(batch))
            table.upsert(
                merge_daily_funnels(table.read_matching(batch_funnel), batch_funnel),
                label=str(batch_id),
            )

    return start_foreach_batch_with_id(
        events, write_batch, checkpoint_dir, poll_interval
    )

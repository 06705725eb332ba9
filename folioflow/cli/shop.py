"""Commands for shop event analytics."""

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from folioflow.jobs import alerts as alert_jobs
from folioflow.jobs import warehouse
from folioflow.operators.shop.events import parse_events
from folioflow.operators.shop.trends import DEFAULT_RULE, TrendRule
from folioflow.sources.event_log import read_feed_stream, read_inbox_stream
from folioflow.sources.tables import FILES_PER_BATCH, read_table
from folioflow.streaming.landing import start_landing
from folioflow.streaming.runner import await_all
from folioflow.streaming.shop import start_funnel_stream, start_trend_alerts


def land(
    spark: SparkSession,
    inbox: str,
    archive: str,
    feed: str,
    progress: str,
    poll: str | None = None,
    batch_size: int = FILES_PER_BATCH,
) -> None:
    """Copy incoming log files from the inbox directory to the archive and the live feed."""
    await_all(
        start_landing(
            read_inbox_stream(spark, inbox, batch_size), archive, feed, progress, poll
        )
    )


def load_warehouse(
    spark: SparkSession,
    archive: str,
    database: str,
    as_of: date | None = None,
    location: str | None = None,
) -> None:
    """Overwrite the product and logistics fact tables with the data for one arrival date.

    Loads the day before --as-of, falling back to the --as-of date itself. --as-of defaults to the
    latest date in the archive.
    """
    print(
        f"Loaded {warehouse.load_warehouse(spark, archive, database, as_of, location)}."
    )


def watch_trends(
    spark: SparkSession,
    feed: str,
    alerts: str,
    progress: str,
    poll: str | None = None,
    batch_size: int = FILES_PER_BATCH,
    threshold: int = DEFAULT_RULE.threshold,
) -> None:
    """Write a count and a trend flag per product as each sliding window closes."""
    rule = TrendRule(threshold=threshold)
    start_trend_alerts(
        spark, feed, alerts, progress, poll, rule, batch_size
    ).awaitTermination()


def refresh_alerts(
    spark: SparkSession,
    data: str,
    alerts: str,
    since: date | None = None,
    threshold: int = DEFAULT_RULE.threshold,
) -> None:
    """Recompute all alerts from shop_events, or those affected by arrivals since a UTC date."""
    start_time = lit(datetime.combine(since, time(), UTC)) if since else None
    events_df = read_table(spark, data, "shop_events")
    alert_jobs.refresh_alerts(
        events_df, alerts, start_time, TrendRule(threshold=threshold)
    )


def import_alerts(spark: SparkSession, lines: str, alerts: str) -> None:
    """Merge alerts from JSON Lines files into the alert table, skipping invalid lines."""
    alert_jobs.import_alerts(spark, lines, alerts)


def watch_funnel(
    spark: SparkSession,
    feed: str,
    funnel: str,
    progress: str,
    poll: str | None = None,
    batch_size: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update the daily product funnel table from the live feed."""
    events_df = parse_events(read_feed_stream(spark, feed, batch_size))
    start_funnel_stream(events_df, funnel, progress, poll).awaitTermination()

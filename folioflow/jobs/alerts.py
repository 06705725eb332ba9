"""Batch writes to the alert table, which is shared with the streaming trend job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from folioflow.operators.ranking import first_per_key
from folioflow.operators.shop import alerts
from folioflow.operators.shop.trends import (
    DEFAULT_RULE,
    TrendRule,
    compute_incremental_counts,
    compute_sliding_counts,
)
from folioflow.sources.messages import read_numbered_lines
from folioflow.sources.stores import get_alert_table
from folioflow.sources.workspace import materialization_scope


@materialization_scope()
def refresh_alerts(
    events: DataFrame,
    alerts_dir: str,
    since: Column | None = None,
    rule: TrendRule = DEFAULT_RULE,
) -> None:
    """Recompute and upsert alerts from stored events, including late events the stream dropped.

    If `since` is set, only windows with an event that arrived at or after that time are written.
    """
    counts = (
        compute_sliding_counts(events, rule)
        if since is None
        else compute_incremental_counts(events, since, rule)
    )
    rows = alerts.alerts_to_rows(alerts.build_alert_records(counts))
    get_alert_table(events.sparkSession, alerts_dir).upsert(rows)


@materialization_scope()
def import_alerts(spark: SparkSession, lines_path: str, alerts_dir: str) -> None:
    """Upsert the last valid alert for each key from JSON Lines input, skipping invalid lines."""
    complete_alerts = alerts.filter_complete_alerts(
        alerts.parse_alerts(read_numbered_lines(spark, lines_path))
    )
    latest_alerts = first_per_key(complete_alerts, ["row_key"], [desc("line_no")])
    get_alert_table(spark, alerts_dir).upsert(alerts.alerts_to_rows(latest_alerts))

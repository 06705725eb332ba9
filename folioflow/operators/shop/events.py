"""Parse raw log lines into typed shop events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from folioflow.functions.clock import parse_instant, utc_date
from folioflow.functions.json_values import parse_json_record
from folioflow.functions.text import trim
from folioflow.operators.frames import evaluate_once

CLICK = "click"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
DELIVERY_UPDATE = "delivery_status_update"

# Schema of a JSON event line.
_EVENT_TYPES_BY_FIELD = {
    "event_id": "STRING",
    "timestamp": "STRING",
    "user_id": "BIGINT",
    "product_id": "BIGINT",
    "product_name": "STRING",
    "category": "STRING",
    "action": "STRING",
    "price": "DOUBLE",
    "delivery_status": "STRING",
}


def parse_events(raw_log: DataFrame) -> DataFrame:
    """Replace `line` with its parsed event fields, dropping lines that are not JSON objects.

    A field of the wrong type becomes null and the rest of the event is kept. Supports streaming.
    """
    line = col("line")
    # JSON itself allows only four whitespace characters around the object.
    is_trimmed = line.startswith("{") & line.endswith("}")
    trimmed = raw_log.withColumn("line", when(is_trimmed, line).otherwise(trim(line)))
    parsed = evaluate_once(
        trimmed, line=parse_json_record("line", _EVENT_TYPES_BY_FIELD)
    ).where("line IS NOT NULL")
    timestamped = evaluate_once(parsed, event_ts=parse_instant("line.timestamp"))
    return timestamped.select("*", "line.*").drop("line", "timestamp")


def filter_events_with_id(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ID; only these are loaded into the warehouse."""
    return events.where("event_id IS NOT NULL")


def clean_events(raw_log: DataFrame) -> DataFrame:
    """Parse a raw log, drop events without an ID, and add the UTC event date as `dt`."""
    return filter_events_with_id(parse_events(raw_log)).withColumn(
        "dt", utc_date("event_ts")
    )


def filter_by_action(events: DataFrame, *actions: str) -> DataFrame:
    """Keep events whose action exactly matches one of `actions`."""
    return events.where(col("action").isin(*actions))


def filter_engagement_events(events: DataFrame) -> DataFrame:
    """Keep timestamped clicks and cart additions, the events used for trend detection."""
    return filter_by_action(events, CLICK, ADD_TO_CART).where("event_ts IS NOT NULL")

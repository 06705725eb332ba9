"""Reference models for parsing and aggregating the raw shop event log."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.support.tables import group_rows


def parse_strict_json(text):
    """Parse exactly one JSON value. Raise ValueError otherwise, including for NaN and Infinity."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text or "", parse_constant=reject_constant)


def parse_json_object(text):
    try:
        value = parse_strict_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_utc_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_events(tables):
    for row in tables.shop_log:
        if (record := parse_json_object(row.line.strip())) is None:
            continue
        text_fields = (
            "event_id",
            "product_name",
            "category",
            "action",
            "delivery_status",
        )
        event = SimpleNamespace(
            line_id=row.line_id, **{name: record.get(name) for name in text_fields}
        )
        for name in ("user_id", "product_id"):
            setattr(
                event, name, record[name] if type(record.get(name)) is int else None
            )
        price = record.get("price")
        event.price = float(price) if type(price) in (int, float) else None
        event.time = _parse_utc_timestamp(record.get("timestamp"))
        event.dt = event.time and event.time.date()
        event.arrival_date = row.arrived_at.date()
        yield event


def clean_events(tables):
    for e in _parse_events(tables):
        if e.event_id is not None:
            time_fields = (e.time, e.dt, e.arrival_date)
            attributes = (
                e.product_name,
                e.category,
                e.action,
                e.price,
                e.delivery_status,
            )
            yield e.line_id, e.event_id, *time_fields, e.user_id, e.product_id, *attributes


def _get_daily_batch(tables):
    arrival_dates = {row.arrived_at.date() for row in tables.shop_log}
    batch_date = min(
        arrival_dates & {max(arrival_dates), max(arrival_dates) - timedelta(days=1)}
    )
    return batch_date, [
        e
        for e in _parse_events(tables)
        if e.arrival_date == batch_date and e.event_id is not None
    ]


def _sum_or_null(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def daily_warehouse_load(tables):
    batch_date, events = _get_daily_batch(tables)
    for key, group in group_rows(
        events, lambda e: (e.category, e.product_id, e.product_name)
    ).items():
        actions = Counter(e.action for e in group)
        clicks = actions["click"]
        cart_adds = actions["add_to_cart"]
        checkouts = actions["checkout"]
        revenue = _sum_or_null(
            e.price if e.action == "checkout" else 0.0 for e in group
        )
        unique_users = len({e.user_id for e in group} - {None})
        conversion_rate = 100 * checkouts / clicks if clicks else 0.0
        yield batch_date, *key, clicks, cart_adds, checkouts, revenue, unique_users, conversion_rate


def daily_logistics_load(tables):
    batch_date, events = _get_daily_batch(tables)
    updates = [
        e
        for e in events
        if e.action == "delivery_status_update" and e.user_id is not None
    ]
    joined = [
        (checkout, status)
        for checkout in events
        if checkout.action == "checkout"
        for status in [
            u.delivery_status for u in updates if u.user_id == checkout.user_id
        ]
        or [None]
    ]
    for key, group in group_rows(joined, lambda pair: (pair[0].dt, pair[1])).items():
        order_count = sum(checkout.user_id is not None for checkout, _ in group)
        yield batch_date, *key, order_count, _sum_or_null(
            checkout.price for checkout, _ in group
        )


def stream_trend_alerts(tables):
    events = [
        e
        for e in _parse_events(tables)
        if e.time and e.action in ("click", "add_to_cart")
    ]
    counts = Counter(
        (
            str(e.product_id),
            e.time.replace(second=0, microsecond=0) + timedelta(minutes=offset),
        )
        for e in events
        for offset in range(1, 6)
    )
    max_event_time = max((e.time for e in events), default=None)
    for (product_id, window_end), count in counts.items():
        if window_end <= max_event_time - timedelta(seconds=30):
            bounds = (
                f"{bound:%Y-%m-%d %H:%M:%S}"
                for bound in (window_end - timedelta(minutes=5), window_end)
            )
            yield f"{product_id}_{int(window_end.timestamp()) * 1000}", product_id, count, *bounds, count >= 10

"""Generate synthetic shop events, API requests and metric samples at window and TTL boundaries."""

import json
from datetime import timedelta, timezone

from tests.awkward.draw import row, with_duplicates
from tests.support.build import at

_ACTIONS = ["click"] * 5 + [
    "add_to_cart",
    "checkout",
    "delivery_status_update",
    "Click",
    None,
]
_BOUNDARY_SECONDS = [0, 0.000001, 29, 29.999999, 30, 30.5, 59.999999]

_NON_EVENT_LINES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{}",
    "not json",
    "{'event_id': 'x'}",
]
_CORRUPTION_TEMPLATES = [
    "{} tail",
    "{}{{}}",
    "[{}]",
    "{},",
    " \t{} ",
    "{}]}}",
    '{},{{"_seal":1}}',
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026",
    "10:30",
    1772323200,
    "2026-02-30T10:00:00Z",
    "2026-03-01",
]


def _generate_event(rng, number):
    return row(
        rng,
        event_id=[f"e{number}"] * 8 + ["", None],
        user_id=[4000, 4000, 4000, 1, 2, -3, 2**40, number, None],
        product_id=[701, 701, 701, 2, 0, None],
        product_name=["Mesa", "Mesa", "mesa ", "", "Cadeira 🪑", None],
        category=["Casa", "Casa", "casa", None],
        action=_ACTIONS,
        price=[0.0, 19.9, 1e7, -5.5, None],
        delivery_status=["delivered", "in_transit", "", None],
    )


def _generate_timestamp(rng):
    return at(rng.choice(_BOUNDARY_SECONDS), minutes=rng.randint(-8, 8))


def shop_events(rng):
    rows = []
    for number in range(400):
        event_ts = _generate_timestamp(rng)
        arrival_ts = event_ts + timedelta(
            seconds=rng.choice([0, 0, 1, 30, 31, 400, 7_200])
        )
        timestamps = row(
            rng,
            event_ts=[event_ts] * 9 + [None],
            arrived_at=[arrival_ts, arrival_ts, at(90)],
        )
        rows.append(_generate_event(rng, number) | timestamps)
    return with_duplicates(rng, rows)


def _generate_log_line(rng, number):
    event_ts = _generate_timestamp(rng)
    formatted_timestamps = [
        event_ts.isoformat(),
        event_ts.astimezone(timezone(timedelta(hours=-3, minutes=-30))).isoformat(),
        event_ts.replace(tzinfo=None).isoformat(),
        event_ts.strftime("%Y-%m-%d %H:%M:%S.%f999Z"),
        event_ts.strftime("%Y%m%dT%H%M%S+0000"),
    ]
    event = _generate_event(rng, number) | {
        "timestamp": rng.choice(formatted_timestamps * 6 + _EDGE_CASE_TIMESTAMPS)
    }
    if rng.random() < 0.3:
        mixed_type_values = ["12", "", "NaN", 1.5, 3, True, [1], {"user_id": 1}]
        event[rng.choice(["user_id", "product_id", "price", "Price", "_seal"])] = (
            rng.choice(mixed_type_values)
        )
    if rng.random() < 0.1:
        del event[rng.choice(list(event))]
    text = json.dumps(event, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        rng.choice(_NON_EVENT_LINES),
        text[:-9],
        rng.choice(_CORRUPTION_TEMPLATES).format(text),
    ]
    return rng.choice(
        [text] * 8 + [f"\N{NO-BREAK SPACE}\f{text} \N{EM SPACE}", *malformed_lines]
    )


def shop_log(rng):
    arrival_times = [at(-0.000001), at(-1), at(-2), at(), at(days=-3)]
    lines = with_duplicates(
        rng, [_generate_log_line(rng, number) for number in range(400)]
    )
    return [
        (number, rng.choice(arrival_times), line) for number, line in enumerate(lines)
    ]


def api_log(rng, questions):
    ids = [question["id"] for question in questions[:6]]
    rows = [
        row(
            rng,
            request_id=[request_id],
            ts=[
                at(
                    rng.choice([0, 0, 0, 0.000001, 299, 300]),
                    hours=6 * rng.randrange(24),
                )
            ],
            user_id=[2] * 6 + [*range(3, 12), None],
            user_role=["professor", "professor", "estudante", "Professor", None],
            op=["add"] * 8
            + ["search"] * 6
            + ["remove", "remove", "get", "get", "clear", "ADD"],
            question_id=[*ids, ids[0], ids[0].upper(), "", None],
            run_no=[1, 1, 2, 3, 4, None],
            scenario=["sem_cache", "com_cache", "misto", "estresse", "outro", None],
            latency_ms=[0.0, 50.0, 50.0, 500.0, round(rng.expovariate(0.01), 1), None],
            status=[200, 200, 199, 399, 400, None],
            cache_hit=[True, False, None],
        )
        for request_id in range(700)
    ]
    return with_duplicates(rng, rows)


def metric_samples(rng):
    labels = {
        "cache_hits_total": [""],
        "cache_misses_total": [""],
        "requests_total": ["2xx", "5xx"],
        "seconds_bucket": ["0.1", "0.5", "2", "10", "+Inf", "slow"],
        "unbounded_bucket": ["+Inf"],
        "memory_bytes": [""],
        "ingest_committed_offset": ["0", "1", "01", "9", "all"],
    }
    rows = []
    for metric, label in (
        (metric, label) for metric in labels for label in labels[metric]
    ):
        for instance in ("a", "b"):
            offset_seconds, value = rng.choice([-70, 0]), 0
            for _ in range(30):
                offset_seconds += rng.choice([10] * 8 + [0.5, 9.5, 50, 60, 300, 3_000])
                value = rng.choice([value + rng.randint(0, 9)] * 9 + [0, 0.5])
                rows.append(
                    (
                        metric,
                        instance,
                        label,
                        at(offset_seconds),
                        rng.choice([value] * 9 + [None]),
                    )
                )
    return with_duplicates(rng, rows)

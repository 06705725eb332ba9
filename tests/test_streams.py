"""Tests for streams across micro-batches, restarts and crashes. Malformed inputs are synthetic."""

import json
from itertools import batched
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from folioflow.jobs.migration import migrate, create_table_if_absent
from folioflow.operators.carts.replay import with_cart_positions
from folioflow.operators.ingest.audit import aggregate_ingest_counters
from folioflow.operators.shop.alerts import rows_to_alerts
from folioflow.sources.event_log import (
    read_archive,
    read_feed,
    read_inbox_stream,
    restore_byte_order_marks,
)
from folioflow.sources.index_store import IndexStore
from folioflow.sources.rules import read_rules
from folioflow.sources.stores import (
    get_alert_table,
    get_dead_letter_table,
    document_store,
    get_ingest_metrics_table,
)
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.versions import VersionedFolder
from folioflow.streaming.cache import read_hit_rates, start_hit_rate_stream
from folioflow.streaming.carts import apply_requests, get_cart_table, start_cart_stream
from folioflow.streaming.documents import (
    INGEST_METRICS,
    start_index_updates,
    start_ingest,
)
from folioflow.streaming.landing import start_feed, start_landing
from folioflow.streaming.runner import await_all, start_foreach_batch
from folioflow.streaming.shop import (
    get_funnel_table,
    start_funnel_stream,
    start_trend_alerts,
)
from tests.awkward import write_edge_case_tables
from tests.expectations import assert_query_result
from tests.models import ingest
from tests.support.build import append_file, at, document, create_df, message
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed="streams")


def simulate_crash_before_commit(checkpoint_dir):
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_with_restarts(spark, work_dir, table_name, rows, start_stream):
    """Stream rows in three chunks, stopping after each and simulating a crash in the second."""
    for chunk_index, chunk in enumerate(batched(rows, len(rows) // 3 + 1)):
        append_file(work_dir, table_name, map(vars, chunk))
        queries = start_stream(
            read_table_stream(spark, str(work_dir), table_name),
            str(work_dir / "progress"),
        )
        await_all(queries if isinstance(queries, list) else [queries])
        if chunk_index == 1:
            simulate_crash_before_commit(work_dir / "progress")


def test_landing_writes_each_line_exactly_once(spark, tables, tmp_path):
    archive_dir = str(tmp_path / "archive")
    feed_dir = str(tmp_path / "feed")

    def start_stream(log_df, checkpoint_dir):
        return start_landing(log_df, archive_dir, feed_dir, checkpoint_dir)

    run_stream_with_restarts(spark, tmp_path, "shop_log", tables.shop_log, start_stream)
    (tmp_path / "feed" / "part-unfinished.txt").write_text("never committed\n")
    expected = [(row.line, row.arrived_at.date()) for row in tables.shop_log]
    assert_same_rows(collect_rows(read_archive(spark, archive_dir)), expected)
    assert_same_rows(
        collect_rows(read_feed(spark, feed_dir)), [(line,) for line, _ in expected]
    )


def test_leading_byte_order_mark_is_restored_on_read(spark, tmp_path):
    lines = ["\ufeffa", "\ufeffa", "a"]
    for start_index in (0, 2):
        append_file(
            tmp_path, "shop_log", [(1, at(), line) for line in lines[start_index:]]
        )
    log_df = read_table_stream(spark, str(tmp_path), "shop_log", files_per_batch=1)
    archive_dir = str(tmp_path / "archive")
    feed_dir = str(tmp_path / "feed")
    await_all(start_landing(log_df, archive_dir, feed_dir, str(tmp_path / "progress")))
    for landed_df in (read_archive(spark, archive_dir), read_feed(spark, feed_dir)):
        assert_same_rows(
            collect_rows(restore_byte_order_marks(landed_df).select("line")),
            zip([*lines, "a"]),
        )


def test_polling_stream_processes_new_files_until_another_query_fails(spark, tmp_path):
    def fail_on_poison_record(batch_df):
        assert batch_df.where("line = 'poison'").isEmpty(), "poisoned batch"

    inbox_dir = tmp_path / "inbox"
    feed_dir = f"{tmp_path}/feed"
    trigger_interval = "100 milliseconds"
    inbox_dir.mkdir()
    log_df = read_inbox_stream(spark, str(inbox_dir))
    feed_query = start_feed(log_df, feed_dir, f"{tmp_path}/p1", trigger_interval)
    validation_query = start_foreach_batch(
        log_df, fail_on_poison_record, f"{tmp_path}/p2", trigger_interval
    )
    for line in ("fine", "poison"):
        (inbox_dir / "_open").write_text(line)
        (inbox_dir / "_open").rename(inbox_dir / line)
        feed_query.processAllAvailable()
    with pytest.raises(StreamingQueryException, match="poisoned batch"):
        await_all([feed_query, validation_query])
    assert not feed_query.isActive
    assert sorted(collect_rows(read_feed(spark, feed_dir))) == [("fine",), ("poison",)]


def test_trend_windows_close_by_event_time(spark, tmp_path):
    def process_events(file_name, *seconds, action="click"):
        events = [
            {"timestamp": at(second).isoformat(), "action": action}
            for second in seconds
        ]
        (feed_dir / file_name).write_text(
            "\n".join(["{broken", *map(json.dumps, events)])
        )
        start_trend_alerts(
            spark, str(feed_dir), alerts_dir, str(tmp_path / "progress")
        ).awaitTermination()
        alerts_df = rows_to_alerts(get_alert_table(spark, alerts_dir).read())
        windows_df = alerts_df.selectExpr(
            "right(window_end, 5)", "click_count", "alert_trend"
        )
        return sorted(collect_rows(windows_df))

    feed_dir = tmp_path / "feed"
    alerts_dir = str(tmp_path / "alerts")
    feed_dir.mkdir()
    (feed_dir / "_open").write_text(
        json.dumps({"timestamp": at(9_999).isoformat(), "action": "click"})
    )
    assert process_events("a", *[5] * 8, 89) == []
    assert process_events("b", 9_999, action="checkout") == []
    assert process_events("c", 59, 90) == [("01:00", 9, False)]
    simulate_crash_before_commit(tmp_path / "progress")
    assert process_events("d", 6, 150) == [("01:00", 9, False), ("02:00", 12, True)]


def test_funnel_counts_each_event_exactly_once(spark, tables, tmp_path):
    funnel_dir = str(tmp_path / "funnel")

    def start_stream(events_df, checkpoint_dir):
        return start_funnel_stream(events_df, funnel_dir, checkpoint_dir)

    run_stream_with_restarts(
        spark, tmp_path, "shop_events", tables.shop_events, start_stream
    )
    funnel_df = get_funnel_table(spark, funnel_dir).read()
    assert_query_result("stream_product_funnel", tables, collect_rows(funnel_df))


def test_ingest_handles_out_of_order_messages_crashes_and_full_replay(
    spark, tables, tmp_path
):
    store_dir = str(tmp_path / "store")
    dead_letter_dir = str(tmp_path / "dead")

    def start_stream(messages_df, checkpoint_dir):
        return start_ingest(
            messages_df,
            store_dir,
            dead_letter_dir,
            checkpoint_dir,
            metrics_dir=f"{tmp_path}/metrics",
        )

    run_stream_with_restarts(
        spark, tmp_path, "question_feed", tables.question_feed, start_stream
    )
    metrics_df = get_ingest_metrics_table(spark, f"{tmp_path}/metrics").read()
    assert_query_result(
        "stream_ingest_counters",
        tables,
        collect_rows(aggregate_ingest_counters(metrics_df)),
    )
    assert metrics_df.where("NOT docs_per_second <=> stored / write_seconds").isEmpty()
    replay_df = read_table_stream(spark, tables.folder, "question_feed")
    start_stream(replay_df, str(tmp_path / "replay")).awaitTermination()
    documents_df = document_store(spark, store_dir).read().select("id", "message_id")
    assert_same_rows(
        collect_rows(documents_df),
        [row[:2] for row in ingest.stream_ingest_documents(tables)],
    )
    expected_dead_letters = [
        row for row in ingest.dead_letters(tables) if row[-1] == "consumidor"
    ]
    assert_same_rows(
        collect_rows(get_dead_letter_table(spark, dead_letter_dir).read()),
        expected_dead_letters,
    )


def test_ingest_reports_metrics_per_micro_batch(spark, tmp_path):
    append_file(tmp_path, "question_feed", [message(1, document("a")), message(2, "{")])
    append_file(
        tmp_path,
        "question_feed",
        [message(3, document("a")), message(4, document("b"))],
    )
    messages_df = read_table_stream(
        spark, str(tmp_path), "question_feed", files_per_batch=1
    )
    query = start_ingest(
        messages_df, f"{tmp_path}/store", f"{tmp_path}/dead", f"{tmp_path}/progress"
    )
    query.awaitTermination()
    counts = [
        tuple(progress.observedMetrics[INGEST_METRICS])
        for progress in query.recentProgress
    ]
    assert sorted(counts) == [(1, 1), (2, 0)]


def test_batch_ingested_during_migration_is_written_to_new_table(spark, tmp_path):
    def open_store_with_migration(session, path):
        if path.endswith(old_path):
            migrate(session, old_path, new_path, alias_path)
        return document_store(session, path)

    alias_path, old_path, new_path = (
        str(tmp_path / name) for name in ("live", "v1", "v2")
    )
    create_table_if_absent(create_df("questions", []), old_path, alias_path)
    append_file(tmp_path, "question_feed", [message(1, document("a", enunciado="Olá"))])
    messages_df = read_table_stream(spark, str(tmp_path), "question_feed")
    with patch(
        "folioflow.streaming.documents.document_store", open_store_with_migration
    ):
        start_ingest(
            messages_df, alias_path, f"{tmp_path}/dead", f"{tmp_path}/progress"
        ).awaitTermination()
    assert collect_rows(
        document_store(spark, new_path).read().select("texto_completo")
    ) == [("Olá",)]


def test_index_updates_apply_each_batch_exactly_once(spark, tables, tmp_path):
    index_dir = str(tmp_path / "index")
    rules = read_rules(spark, tables.folder)
    index = IndexStore(spark, index_dir)
    index.rebuild(read_table(spark, tables.folder, "questions"), rules)

    def start_stream(messages_df, checkpoint_dir):
        return start_index_updates(messages_df, index_dir, rules, checkpoint_dir)

    run_stream_with_restarts(
        spark, tmp_path, "question_feed", tables.question_feed, start_stream
    )
    assert_query_result(
        "stream_index_updates", tables, collect_rows(index.read().term_statistics())
    )


@pytest.mark.parametrize("delivery", ["in order", "shuffled"])
def test_cart_state_is_independent_of_arrival_order(spark, tables, tmp_path, delivery):
    carts_dir = str(tmp_path / "carts")
    questions_df = read_table(spark, tables.folder, "questions")

    def start_stream(requests_df, checkpoint_dir):
        return start_cart_stream(
            requests_df, lambda: questions_df, carts_dir, checkpoint_dir
        )

    requests = Random(1).sample(tables.api_log, len(tables.api_log))
    if delivery == "in order":
        requests.sort(key=lambda request: (request.ts, request.request_id))
        # Restart only within the last day of data, so carts spanning a restart have not yet expired.
        append_file(tmp_path, "api_log", map(vars, requests[:-90]))
        del requests[:-90]
    run_stream_with_restarts(spark, tmp_path, "api_log", requests, start_stream)
    carts_df = with_cart_positions(get_cart_table(spark, carts_dir).read())
    items_df = carts_df.select("user_id", "question_id", "cart_pos", "added_at")
    assert_query_result("stream_cart_state", tables, collect_rows(items_df))


def test_expired_carts_of_idle_users_are_evicted(spark, tmp_path):
    def apply_operations(hour, *operations):
        requests = [
            (10 * hour + index, at(hours=hour), user_id, None, op, question_id)
            for index, (user_id, op, question_id) in enumerate(operations)
        ]
        apply_requests(
            table,
            create_df("api_log", requests),
            create_df("questions", map(document, "ab")),
        )
        return sorted(collect_rows(table.read().select("user_id", "question_id")))

    table = get_cart_table(spark, str(tmp_path))
    assert (
        len(apply_operations(0, (1, "add", "a"), (2, "add", "a"), (3, "add", "a"))) == 3
    )
    items_before_expiry = apply_operations(
        23, (1, "add", "a"), (2, "add", "b"), (3, "remove", "a")
    )
    assert items_before_expiry == [(1, "a"), (2, "a"), (2, "b")]
    assert apply_operations(24, (None, "search", None)) == [(2, "a"), (2, "b")]
    assert apply_operations(1, (1, "add", "b")) == [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, "b"),
    ]


def test_cache_lookups_are_deduplicated_regardless_of_lateness(spark, tables, tmp_path):
    rates_dir = str(tmp_path / "rates")

    def start_stream(requests_df, checkpoint_dir):
        return start_hit_rate_stream(requests_df, rates_dir, checkpoint_dir)

    run_stream_with_restarts(spark, tmp_path, "api_log", tables.api_log, start_stream)
    assert_query_result(
        "cache_hit_rate", tables, collect_rows(read_hit_rates(spark, rates_dir))
    )


def test_late_search_recomputes_only_affected_window(spark, tmp_path):
    def process_searches(*minutes):
        searches = [
            {"request_id": minute, "ts": at(minutes=minute), "op": "search"}
            for minute in minutes
        ]
        append_file(
            tmp_path, "api_log", [search | {"cache_hit": True} for search in searches]
        )
        requests_df = read_table_stream(spark, str(tmp_path), "api_log")
        start_hit_rate_stream(
            requests_df, f"{tmp_path}/rates", f"{tmp_path}/progress"
        ).awaitTermination()

    process_searches(*range(1, 100))
    process_searches(0)
    latest_version = VersionedFolder(spark, f"{tmp_path}/rates/counts").current()[-1]
    assert collect_rows(spark.read.parquet(latest_version.path)) == [(at(), 5, 0)]

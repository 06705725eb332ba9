"""Maintain each user's cart from a stream of requests that may arrive out of order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from folioflow.concurrency import run_concurrently
from folioflow.operators.carts.replay import (
    CART_SCHEMA,
    extract_cart_operations,
    compute_final_carts,
    build_restore_operations,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.keyed_table import KeyedTable
from folioflow.sources.workspace import materialize
from folioflow.streaming.runner import start_foreach_batch

_CART_ITEM_KEY = ["user_id", "question_id"]
_OPERATION_SCHEMA = (
    "user_id BIGINT, request_id BIGINT, ts TIMESTAMP, user_role STRING, op STRING,"
    " question_id STRING"
)


def get_cart_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of active cart items, each with its cart's `expires_at`.

    The table's version label holds the timestamp and ID of the latest applied request.
    """
    delete_condition = "expires_at IS NULL"
    return KeyedTable(
        spark,
        path,
        CART_SCHEMA,
        _CART_ITEM_KEY,
        deleted_when=delete_condition,
        clustered=True,
    )


def _get_operation_table(spark: SparkSession, cart_table: KeyedTable) -> KeyedTable:
    """Return the full cart operation history, keyed by user and request."""
    path = f"{cart_table.versions.path}/operations"
    keys = ["user_id", "request_id"]
    return KeyedTable(spark, path, _OPERATION_SCHEMA, keys, clustered=True)


def _get_high_water_mark(table: KeyedTable) -> Column:
    """Return the highest applied (ts, request_id), or null fields (which sort first) if none."""
    micros, _, request_id = (table.versions.label() or "").partition("_")
    timestamp = timestamp_micros(lit(micros).try_cast("bigint"))
    return struct(
        timestamp.alias("ts"), lit(request_id).try_cast("bigint").alias("request_id")
    )


def apply_requests(
    table: KeyedTable, requests: DataFrame, questions: DataFrame
) -> None:
    """Update the stored carts to reflect all requests so far, applied in event-time order.

    Only carts affected by these requests are replayed. Users whose operations are all on time
    resume from their stored cart; users with a late or duplicate operation are replayed from the
    operation history. Any request can advance event time, which expires inactive users' carts.
    """
    position = struct("ts", "request_id")
    high_water_mark = _get_high_water_mark(table)
    latest = requests.select(greatest(F.max(position), high_water_mark).alias("latest"))
    micros, request_id = latest.selectExpr(
        "unix_micros(latest.ts)", "latest.request_id"
    ).first()
    if micros is None:
        return
    now = timestamp_micros(lit(micros))
    operations = materialize(extract_cart_operations(requests).distinct())
    users = materialize(
        operations.groupBy("user_id").agg(
            F.max(position <= high_water_mark).alias("late")
        )
    )
    late_users = users.where("late")
    history = _get_operation_table(requests.sparkSession, table)

    stored_items = skew_aware_join(
        table.read_matching(users), users, ["user_id"], "question_id", "inner"
    )
    late_user_history = history.read_matching(late_users).join(
        late_users, "user_id", "left_semi"
    )
    prior_operations = build_restore_operations(
        stored_items.where("NOT late")
    ).unionByName(extract_cart_operations(late_user_history))
    carts = compute_final_carts(
        prior_operations.unionByName(operations), questions, now
    )

    expired_items = table.read().where(col("expires_at") <= now)
    # Items no longer in an active cart get null non-key columns, which marks them for deletion.
    changes = carts.join(
        stored_items.select(_CART_ITEM_KEY)
        .union(expired_items.select(_CART_ITEM_KEY))
        .distinct(),
        _CART_ITEM_KEY,
        "full",
    )
    run_concurrently(
        requests.sparkSession,
        lambda: history.upsert(operations),
        lambda: table.upsert(changes, f"{micros}_{request_id}"),
    )


def start_cart_stream(
    requests: DataFrame,
    read_questions: Callable[[], DataFrame],
    carts_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the cart table (see `get_cart_table`) up to date.

    Carts are stored in the table rather than in per-key streaming state, which would send all
    operations of a shared account to a single task. `read_questions` is called for every batch so
    that questions newly added to the corpus can be put in a cart.
    """
    table = get_cart_table(requests.sparkSession, carts_dir)

    def write_batch(batch: DataFrame) -> None:
        apply_requests(table, batch, read_questions())

    return start_foreach_batch(requests, write_batch, checkpoint_dir, poll_interval)

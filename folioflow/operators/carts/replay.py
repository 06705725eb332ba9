"""Replay cart operations without keeping cart contents in memory.

Between cart resets (clears or expiries), each question's history is independent: it is in the cart
if and only if its last operation was an add. The replay therefore reduces to a few scans, which
distribute across the cluster even when one shared account has a third of all operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from folioflow.operators.carts.expiry import (
    CART_TTL_MICROS,
    IN_CART_CONDITION,
    compute_expiries_sequentially,
    compute_expiries_iteratively,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.sequences import Sequences, after, before, overall, cumulative
from folioflow.sources.workspace import materialize

# If an account has more operations than this, accounts are replayed in blocks.
MAX_OPERATIONS_PER_TASK = 250_000

CART_SCHEMA = (
    "user_id BIGINT, question_id STRING, added_at TIMESTAMP, request_id BIGINT,"
    " expires_at TIMESTAMP"
)

_MIN_REQUEST_ID = -(2**63)


def extract_cart_operations(requests: DataFrame) -> DataFrame:
    """Extract signed-in users' adds, removes and clears, with `at` and `turn` as sort keys."""
    return requests.where(
        "user_id IS NOT NULL AND op IN ('add', 'remove', 'clear')"
    ).selectExpr(
        "request_id",
        "ts",
        "user_id",
        "user_role",
        "op",
        "question_id",
        "unix_micros(ts) AS at",
        "request_id AS turn",
    )


def build_restore_operations(carts: DataFrame) -> DataFrame:
    """Convert stored carts into add operations, so a replay can resume from them.

    The adds take effect at the cart's last renewal and preserve the items' timestamps and order.
    """
    return carts.selectExpr(
        "request_id",
        "added_at AS ts",
        "user_id",
        "CAST(NULL AS STRING) AS user_role",
        "'add' AS op",
        "question_id",
        f"unix_micros(expires_at) - {CART_TTL_MICROS} AS at",
        f"{_MIN_REQUEST_ID}L AS turn",
    )


def _partition_by_user(operations: DataFrame) -> tuple[Sequences, DataFrame]:
    by_user = Sequences(["user_id"], ["at", "turn", "request_id"])
    return by_user.fitted_to(operations, MAX_OPERATIONS_PER_TASK)


def _with_expiries(df: DataFrame, by_user: Sequences) -> DataFrame:
    """Join each operation to its user's `expiries` array, which has at most one entry per day."""
    adds = df.where("op = 'add' AND is_known").select(
        "request_id", "user_id", "at", "held_since"
    )
    if by_user.block is None:
        return df.join(compute_expiries_sequentially(adds), "user_id", "left")
    skewed_users = (
        adds.groupBy("user_id").count().where(col("count") > MAX_OPERATIONS_PER_TASK)
    )
    flagged_adds = materialize(
        skew_aware_join(adds, materialize(skewed_users), ["user_id"], "request_id")
    )
    skewed_adds = flagged_adds.where("count IS NOT NULL")
    regular_adds = flagged_adds.where("count IS NULL")
    expiries = compute_expiries_sequentially(regular_adds).unionByName(
        compute_expiries_iteratively(skewed_adds)
    )
    return skew_aware_join(df, materialize(expiries), ["user_id"], "request_id")


def _replay_operations(
    operations: DataFrame, questions: DataFrame, by_user: Sequences
) -> DataFrame:
    """Deduplicate operations; add `status` and running counts of `clears` and `lapses` (expiries)."""
    known_questions = questions.selectExpr("id AS question_id", "true AS is_known")
    df = skew_aware_join(
        operations.drop("user_role"), known_questions, ["question_id"], "request_id"
    ).distinct()
    df = by_user.scan(
        df.fillna({"question_id": "", "is_known": False}),
        clears=cumulative.count(col("op") == "clear"),
        all_clears=overall.count(col("op") == "clear"),
    )
    item_op = expr("IF(is_known AND op != 'clear', struct(op, at), NULL)")
    df = by_user.within("clears", "question_id").scan(
        df,
        previous=before.nearest(item_op),
        removed_later=after.max(col("op") == "remove"),
    )
    held_since = expr("IF(is_known AND previous.op = 'add', previous.at, NULL)")
    df = materialize(df.withColumn("held_since", held_since).drop("previous"))
    return _with_expiries(df, by_user).selectExpr(
        "*",
        "coalesce(array_size(filter(expiries, e -> e <= at)), 0) AS lapses",
        f"""CASE WHEN op = 'clear' THEN 204
                 WHEN NOT is_known THEN 404
                 WHEN op = 'add' THEN IF({IN_CART_CONDITION}, 409, 201)
                 ELSE IF({IN_CART_CONDITION}, 204, 404) END AS status""",
    )


def compute_operation_statuses(
    operations: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the HTTP status and resulting cart size of each operation.

    An add returns 201, or 404 for an unknown question, or 409 if it is already in the cart.
    A remove returns 204, or 404 if the question is not in the cart. A clear returns 204.
    """
    by_user, operations = _partition_by_user(operations)
    size_delta = expr(
        "CASE WHEN status = 201 THEN 1 WHEN op = 'remove' AND status = 204 THEN -1 END"
    )
    return (
        by_user.within("clears", "lapses")
        .scan(
            _replay_operations(operations, questions, by_user),
            size=cumulative.sum(size_delta),
        )
        .selectExpr(
            "request_id", "user_id", "op", "status", "int(nvl(size, 0)) AS cart_size"
        )
    )


def compute_final_carts(
    operations: DataFrame, questions: DataFrame, as_of: Column
) -> DataFrame:
    """Return the items of carts still active at `as_of`, which must be after all operations."""
    by_user, operations = _partition_by_user(operations)
    return (
        _replay_operations(operations, questions, by_user)
        .where("status = 201 AND removed_later IS NOT TRUE")
        .where("clears = all_clears AND lapses = size(expiries) - 1")
        .selectExpr(
            "user_id",
            "question_id",
            "ts AS added_at",
            "request_id",
            "timestamp_micros(array_max(expiries)) AS expires_at",
        )
        .where(col("expires_at") > as_of)
    )


def with_cart_positions(carts: DataFrame) -> DataFrame:
    """Add each item's `cart_pos` in insertion order, and its cart's item count as `total`."""
    by_user = Sequences(["user_id"], ["added_at", "request_id"])
    by_user, items = by_user.fitted_to(carts, MAX_OPERATIONS_PER_TASK)
    numbered = by_user.scan(items, position=cumulative.count(), size=overall.count())
    return numbered.selectExpr(
        *carts.columns, "int(position) AS cart_pos", "int(size) AS total"
    )


def get_current_carts(requests: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the items, with positions, of every cart active at the end of the request log."""
    end_of_log = requests.agg(F.max("ts")).scalar()
    carts = compute_final_carts(
        extract_cart_operations(requests), questions, end_of_log
    )
    return with_cart_positions(materialize(carts))


def get_cart_owners(requests: DataFrame) -> DataFrame:
    """Return each user who has used a cart, with the `user_role` from their latest operation."""
    return (
        extract_cart_operations(requests)
        .groupBy("user_id")
        .agg(expr("max_by(user_role, struct(at, turn)) AS user_role"))
    )

"""Compute cart expiry times, the only part of a replay where each step depends on earlier ones.

A cart expires one TTL after its last successful add, and a duplicate add succeeds only if the cart
has expired since the question was added. Both public functions take the adds of existing questions
as (request_id, user_id, at, held_since), with times in epoch microseconds. They return each user's
sorted `expiries`, the last of which is the expiry of the user's final cart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, lead, sort_array

from folioflow.functions.clock import DAY, MICROS_PER_SECOND
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize

CART_TTL_MICROS = DAY * MICROS_PER_SECOND

# Whether the question added at `held_since` is still in the cart at time `at`.
IN_CART_CONDITION = (
    "(held_since IS NOT NULL AND NOT exists(expiries, e -> held_since < e AND e <= at))"
)


def compute_expiries_sequentially(adds: DataFrame) -> DataFrame:
    """Compute expiries by reducing each user's adds in order. A user's adds must fit in one task."""
    renewed_expiry = f"a.at + {CART_TTL_MICROS} AS due"
    expiries_sql = f"""reduce(
        sort_array(collect_list(struct(at, held_since))),
        struct(CAST(array() AS ARRAY<BIGINT>) AS past, CAST(NULL AS BIGINT) AS due),
        (cart, a) -> CASE
            WHEN a.at >= cart.due THEN struct(cart.past || array(cart.due) AS past, {renewed_expiry})
            WHEN a.held_since IS NULL OR a.held_since < try_element_at(cart.past, -1)
                THEN struct(cart.past AS past, {renewed_expiry})
            ELSE cart END,
        cart -> cart.past || array(cart.due))"""
    return adds.groupBy("user_id").agg(expr(expiries_sql).alias("expiries"))


def compute_expiries_iteratively(adds: DataFrame) -> DataFrame:
    """Compute the same expiries by distributed fixed-point iteration, for accounts of any size.

    Each iteration filters for successful adds using the current expiries, then aggregates them
    into new expiries. This resolves at least one more expiry, and an account has at most one per
    day. An account that is active every day has no intermediate expiries and takes one iteration.
    """
    expiries = materialize(_find_inactivity_expiries(adds.where("held_since IS NULL")))
    while True:
        attempts = skew_aware_join(adds, expiries, ["user_id"], "request_id")
        new_expiries = materialize(
            _find_inactivity_expiries(attempts.where(f"NOT {IN_CART_CONDITION}"))
        )
        if new_expiries.subtract(expiries).isEmpty():
            return new_expiries
        expiries = new_expiries


def _find_inactivity_expiries(successful_adds: DataFrame) -> DataFrame:
    """Find expiries from gaps between adds. None can occur between adds in one TTL-sized bucket."""
    next_success = lead("first").over(Window.partitionBy("user_id").orderBy("first"))
    return (
        successful_adds.groupBy("user_id", floor(col("at") / CART_TTL_MICROS))
        .agg(F.min("at").alias("first"), (F.max("at") + CART_TTL_MICROS).alias("due"))
        .withColumn("next_success", next_success)
        .where("next_success IS NULL OR next_success >= due")
        .groupBy("user_id")
        .agg(sort_array(collect_list("due")).alias("expiries"))
    )

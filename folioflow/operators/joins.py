"""Salted joins that distribute hot keys across the cluster.

Spark only splits a skewed join automatically if both sides come directly from a shuffle and no
later step reuses that shuffle. A join with an aggregate on the same key, the usual case here,
never qualifies.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from folioflow.concurrency import run_concurrently
from folioflow.operators.frames import is_broadcastable, get_shuffle_partitions
from folioflow.sources.workspace import materialize

TILE_SIDE = 2_000


def skew_aware_join(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to `details`, which has few rows per key.

    If either side is broadcastable, no salting is needed. Otherwise `rows` is first counted by key.
    Any key, including null, with more rows than an average task is salted using the SQL expression
    `spread_by`, and its `details` rows are replicated for each salt. `how` is 'left' or 'inner'.
    """
    keys = list(keys)
    if is_broadcastable(details):
        return rows.join(details, keys, how)
    if is_broadcastable(rows):
        # The left side of a left join cannot be broadcast, but its keys can.
        filtered_details = (
            details.join(rows.select(keys), keys, "left_semi")
            if how == "left"
            else details
        )
        return rows.join(filtered_details, keys, how)
    hot_keys = materialize(_find_hot_keys(rows, keys))
    if hot_keys.isEmpty():
        return rows.join(details, keys, how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col("_key")[key]) for key in keys]
        # Safe to broadcast: each hot key exceeds an average task, so there are fewer than tasks.
        with_salt_counts = df.join(broadcast(hot_keys), join_condition, "left").fillna(
            {"_shares": 1}
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_key", "_shares"
        )

    return (
        add_salt(rows, f"pmod(xxhash64({spread_by}), _shares)")
        .join(
            add_salt(details, "explode(sequence(0L, _shares - 1))"),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more rows than an average task, and the salt bucket count for each.

    Buckets are a quarter of an average task, since several may hash to the same task.
    """
    key_counts = rows.groupBy(*keys).count()
    skew_ratio = (
        col("count")
        * get_shuffle_partitions(rows)
        / key_counts.agg(F.sum("count")).scalar()
    )
    return key_counts.where(skew_ratio > 1).select(
        struct(*keys).alias("_key"), ceil(4 * skew_ratio).alias("_shares")
    )


def tiled_left_join(
    left: DataFrame, right: DataFrame, join_key: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Left-join on `join_key`, salting both sides to split each hot key into a grid of tiles.

    A few megabytes for one key on both sides can produce billions of pairs. Each row of such a key
    gets one salt for its own side and is replicated across the other side's salts, so every pair
    matches in exactly one tile. Other keys use a single tile and are not replicated.
    """
    num_partitions = get_shuffle_partitions(left)
    left, right = run_concurrently(
        left.sparkSession,
        partial(_with_row_id, left),
        partial(_with_row_id, right.dropna(subset=join_key)),
    )
    non_null_key_rows = left.dropna(subset=join_key)
    salt_grids = materialize(
        _compute_salt_grids(
            non_null_key_rows, right, join_key, tile_side, num_partitions
        )
    )
    tile_keys = [join_key, "_left_stripe", "_right_stripe"]
    # An explicit partition count stops Spark from coalescing tiles with small input but large output.
    left_tiles = _salt_and_replicate(
        non_null_key_rows, salt_grids, join_key, "_left", "_right"
    ).repartition(num_partitions, *tile_keys)
    right_tiles = _salt_and_replicate(
        right, salt_grids, join_key, "_right", "_left"
    ).repartition(num_partitions, *tile_keys)
    joined = left_tiles.join(right_tiles, tile_keys, "left").drop(*tile_keys[1:])
    null_key_rows = left.where(isnull(join_key)).drop("_row")
    return joined.unionByName(null_key_rows, allowMissingColumns=True)


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add materialized row ids, which distinguish duplicate rows and are stable on task retries."""
    return materialize(rows.withColumn("_row", monotonically_increasing_id()))


def _compute_salt_grids(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    tile_side: int,
    num_partitions: int,
) -> DataFrame:
    """Return the salt bucket count on each side for keys that need more than one tile."""
    tagged_keys = left.select(join_key, lit("_left").alias("side")).union(
        right.select(join_key, lit("_right"))
    )
    salt_counts = (
        least(
            ceil(count_if(col("side") == side) / tile_side), lit(num_partitions)
        ).alias(side)
        for side in ("_left", "_right")
    )
    return (
        tagged_keys.groupBy(join_key)
        .agg(*salt_counts)
        .where("greatest(_left, _right) > 1")
    )


def _salt_and_replicate(
    rows: DataFrame, salt_grids: DataFrame, join_key: str, side: str, other_side: str
) -> DataFrame:
    salt = pmod(xxhash64("_row"), greatest(side, lit(1)))
    other_salts = explode(sequence(lit(0), greatest(other_side, lit(1)) - 1))
    return (
        skew_aware_join(rows, salt_grids, [join_key], "_row")
        .select(
            "*", salt.alias(f"{side}_stripe"), other_salts.alias(f"{other_side}_stripe")
        )
        .drop("_row", side, other_side)
    )

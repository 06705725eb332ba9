"""Top-N rows per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from folioflow.functions import ColumnOrName
from folioflow.operators.frames import get_shuffle_partitions

MERGE_FAN_IN = 64

# For constant limits up to this value, Spark applies a window group limit before the shuffle.
MAX_WINDOW_GROUP_LIMIT = 1_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int | Column,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    With a constant limit of up to `MAX_WINDOW_GROUP_LIMIT`, a hot key costs no more than any other.
    For larger or per-key limits, use `salted_top_per_key`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def salted_top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: Column,
    spread_by: str,
    rank_column: str = "rank",
) -> DataFrame:
    """Apply `top_per_key` to salted buckets of each group, then merge the results in passes.

    After the first pass, no task processes more than `MERGE_FAN_IN` * `limit` rows of one group.
    """
    num_buckets = 2 ** (get_shuffle_partitions(df) - 1).bit_length()
    while num_buckets > 1:
        salt = pmod(xxhash64(spread_by), lit(num_buckets))
        df = top_per_key(df, [*keys, salt], order_by, limit, rank_column).drop(
            rank_column
        )
        num_buckets //= MERGE_FAN_IN
    return top_per_key(df, keys, order_by, limit, rank_column)

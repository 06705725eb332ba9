"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from folioflow.functions.values import typed_literal
from folioflow.operators.sequences import Sequences, overall, cumulative


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per non-null key and named fraction, with its `percentile` name and `value`.

    The result matches Spark's `percentile`, which interpolates at position fraction * (n - 1) but
    holds all of a group's values in one task's memory. This version ranks values within range
    partitions and aggregates only the two values adjacent to each position.
    """
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(*keys, col(column).cast("double").alias("value"))
        .agg(count("*").alias("copies"))
    )
    ranked = Sequences(keys, ["value"]).scan_ranges(
        counts, reached=cumulative.sum("copies"), size=overall.sum("copies")
    )
    percentiles = explode(typed_literal(fractions, "MAP<STRING, DOUBLE>")).alias(
        "percentile", "fraction"
    )
    bounds = (
        ranked.select("*", percentiles)
        .withColumn("position", expr("fraction * (size - 1)"))
        .where("reached > floor(position) AND reached - copies <= ceil(position)")
        .groupBy(*keys, "percentile", "position")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    value = expr(
        "IF(low = high, low, low + (high - low) * (position - floor(position)))"
    )
    return bounds.select(*keys, "percentile", value.alias("value"))

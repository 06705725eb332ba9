"""Resample scraped metrics to fixed time steps: counter rates, histogram quantiles and gauges.

Each step has a short lookback, so series are partitioned into blocks of about an hour, and only
samples near the end of a block are replicated to the next. No task processes a whole series, and
only one shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from folioflow.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    ceil_time_bucket,
    seconds_between,
    time_bucket,
)
from folioflow.operators.sequences import Sequences, before

COUNTER_SUFFIX = "_total"
BUCKET_SUFFIX = "_bucket"
CACHE_COUNTERS = {"hits": "cache_hits_total", "misses": "cache_misses_total"}

RATE_STEP_SECONDS = 10
RATE_RANGE_SECONDS = MINUTE
GAUGE_STEP_SECONDS = 5
GAUGE_STALE_SECONDS = 5 * MINUTE
QUANTILE_PERCENTS = (50, 95, 99)

_SERIES_KEYS = ("metric", "instance", "label")
_BUCKET_BOUND_PATTERN = r"^(?:\+Inf|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\z"


def _explode_time_blocks(
    samples: DataFrame, step_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Emit each sample once per `block` it affects, with its `first_step` and `last_step` there."""
    block_steps = max(HOUR, lookback_seconds) // step_seconds + 1
    expires_at = timestamp_micros(
        unix_micros("ts") + lookback_seconds * MICROS_PER_SECOND
    )
    blocks = (
        f"sequence(floor(first_step / {block_steps}), floor(last_step / {block_steps}))"
    )
    return (
        samples.where("value IS NOT NULL")
        .withColumns(
            {
                "first_step": ceil_time_bucket("ts", step_seconds),
                "last_step": ceil_time_bucket(expires_at, step_seconds) - 1,
            }
        )
        .selectExpr("*", f"explode({blocks}) AS block")
        .withColumns(
            {
                "first_step": expr(f"greatest(first_step, block * {block_steps})"),
                "last_step": expr(f"least(last_step, (block + 1) * {block_steps} - 1)"),
            }
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEYS, "block").orderBy("ts")


def _explode_steps(step_ranges: DataFrame, step_seconds: int) -> DataFrame:
    return (
        step_ranges.where("first_step <= last_step")
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .withColumn("step_ts", timestamp_seconds(col("step") * step_seconds))
    )


def _counter_delta(previous: Column) -> Column:
    """Return the increase in a counter's `value`, treating a decrease as a reset to 0."""
    value = col("value")
    return when(value < previous, value).otherwise(value - previous)


def _compute_increases(
    counters: DataFrame, step_seconds: int, range_seconds: int
) -> DataFrame:
    """Compute `increase` and `duration` per series and step with at least two samples in range.

    A pair of consecutive samples contributes to every step whose range contains both.
    """
    window = _series_window()
    pairs = _explode_time_blocks(counters, step_seconds, range_seconds).withColumns(
        {
            "increase": _counter_delta(lag("value").over(window)),
            "since": lag("ts").over(window),
            "last_step": lag("last_step").over(window),
        }
    )
    return (
        _explode_steps(pairs.where("since < ts"), step_seconds)
        .groupBy(*_SERIES_KEYS, "block", "step_ts")
        .agg(
            F.sum("increase").alias("increase"),
            seconds_between(F.min("since"), F.max("ts")).alias("duration"),
        )
    )


def compute_counter_rates(
    samples: DataFrame,
    step_seconds: int = RATE_STEP_SECONDS,
    range_seconds: int = RATE_RANGE_SECONDS,
) -> DataFrame:
    """Compute counter increases and rates over a trailing range, summed across instances.

    Rates are per second and span the first to the last sample in range, without extrapolation.
    """
    counters = samples.where(col("metric").endswith(COUNTER_SUFFIX))
    return (
        _compute_increases(counters, step_seconds, range_seconds)
        .groupBy("metric", "label", "step_ts")
        .agg(
            expr("count(*) AS series"),
            expr("sum(increase) AS increase"),
            expr("sum(increase / duration) AS rate"),
        )
    )


def compute_scraped_hit_rates(
    samples: DataFrame,
    step_seconds: int = RATE_STEP_SECONDS,
    range_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Compute cache hits and misses per second, and the hit rate, over a trailing range."""
    metric = col("metric")
    counters = samples.where(metric.isin(*CACHE_COUNTERS.values()))
    rates = (
        F.sum(when(metric == counter, col("rate"))).alias(f"{outcome}_per_second")
        for outcome, counter in CACHE_COUNTERS.items()
    )
    hit_rate = expr("try_divide(hits_per_second, hits_per_second + misses_per_second)")
    step_rates = (
        compute_counter_rates(counters, step_seconds, range_seconds)
        .groupBy("step_ts")
        .agg(*rates)
    )
    return step_rates.withColumn("hit_rate", hit_rate)


def _buckets(samples: DataFrame) -> DataFrame:
    return samples.where(
        col("metric").endswith(BUCKET_SUFFIX)
        & col("label").rlike(_BUCKET_BOUND_PATTERN)
    )


def _interpolate_quantile(percent: int) -> Column:
    """Interpolate within the bucket containing the rank; the +Inf bucket yields its lower bound."""
    return expr(f"""max(CASE
            WHEN 100 * below >= {percent} * observations OR 100 * upto < {percent} * observations
                THEN NULL
            WHEN is_overflow THEN low
            ELSE low + (bound - low) * ({percent / 100}D * observations - below) / (upto - below)
        END) AS p{percent}""")


def _compute_quantiles(increases: DataFrame, *keys: str) -> DataFrame:
    """Compute each histogram's percentiles from its bucket increases.

    A missed scrape can leave a bucket with a lower cumulative count than the previous bucket, so
    counts are made monotonic first.
    """
    histogram_window = Window.partitionBy(*keys)
    bucket_window = histogram_window.orderBy("bound")
    return (
        increases.groupBy(*keys, col("label").try_cast("double").alias("bound"))
        .agg(F.sum("increase").alias("upto"))
        .withColumns(
            {
                "upto": F.max("upto").over(bucket_window),
                "is_overflow": col("bound") == float("inf"),
            }
        )
        .withColumns(
            {
                "low": lag("bound", default=0.0).over(bucket_window),
                "below": lag("upto", default=0.0).over(bucket_window),
                "observations": expr("max(IF(is_overflow, upto, NULL))").over(
                    histogram_window
                ),
                "buckets": count("*").over(histogram_window),
            }
        )
        .where("observations > 0 AND buckets > 1")
        .groupBy(*keys, "observations")
        .agg(*map(_interpolate_quantile, QUANTILE_PERCENTS))
    )


def compute_histogram_quantiles(
    samples: DataFrame,
    step_seconds: int = RATE_STEP_SECONDS,
    range_seconds: int = RATE_RANGE_SECONDS,
) -> DataFrame:
    """Compute percentiles over a trailing range from buckets labelled with their upper bound."""
    increases = _compute_increases(_buckets(samples), step_seconds, range_seconds)
    return _compute_quantiles(increases, "metric", "step_ts")


def summarize_histograms(samples: DataFrame) -> DataFrame:
    """Compute each histogram's percentiles over all samples, such as those of one ingest run."""
    series = Sequences(_SERIES_KEYS, ["ts"], time_bucket("ts", HOUR))
    buckets = _buckets(samples).where("value IS NOT NULL")
    pairs = series.scan(buckets, earlier=before.nearest("value")).where(
        "earlier IS NOT NULL"
    )
    return _compute_quantiles(
        pairs.withColumn("increase", _counter_delta(col("earlier"))), "metric"
    )


def resample_gauges(
    samples: DataFrame,
    step_seconds: int = GAUGE_STEP_SECONDS,
    stale_seconds: int = GAUGE_STALE_SECONDS,
) -> DataFrame:
    """Compute each gauge's sum and maximum across series at every step, up to the latest sample.

    Each sample is forward-filled until the next one or until it goes stale. This gives as-of
    join semantics without a join.
    """
    metric = col("metric")
    gauges = samples.where(
        ~metric.endswith(COUNTER_SUFFIX) & ~metric.endswith(BUCKET_SUFFIX)
    )
    final_step = gauges.where("value IS NOT NULL").agg(
        time_bucket(F.max("ts"), step_seconds)
    )
    valid_until = least("last_step", col("replaced_at") - 1, final_step.scalar())
    step_ranges = (
        _explode_time_blocks(gauges, step_seconds, stale_seconds)
        .withColumn("replaced_at", lead("first_step").over(_series_window()))
        .withColumn("last_step", valid_until)
    )
    return (
        _explode_steps(step_ranges, step_seconds)
        .groupBy("metric", "step_ts")
        .agg(
            count("*").alias("series"),
            F.sum("value").alias("value_sum"),
            F.max("value").alias("value_max"),
        )
    )

"""Trending products: sliding-window engagement, sales conversion and late-event auditing."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from folioflow.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket,
)
from folioflow.operators.frames import get_shuffle_partitions
from folioflow.operators.sequences import Sequences, before
from folioflow.operators.shop.events import (
    CHECKOUT,
    filter_engagement_events,
    filter_events_with_id,
    filter_by_action,
)


@dataclass(frozen=True)
class TrendRule:
    """Window and threshold settings for trend detection.

    A product is trending in a window with at least `threshold` clicks and cart additions.
    A streaming job keeps a window open for `tolerance_seconds` past its end to accept late events.
    """

    window_seconds: int = 5 * MINUTE
    slide_seconds: int = MINUTE
    threshold: int = 10
    tolerance_seconds: int = 30

    def __post_init__(self) -> None:
        if self.slide_seconds < 1 or self.window_seconds % self.slide_seconds:
            raise ValueError("A window has to last a whole number of slides.")

    @property
    def windows_per_event(self) -> int:
        """The number of overlapping windows that contain each event."""
        return self.window_seconds // self.slide_seconds


DEFAULT_RULE = TrendRule()


def _with_trend_flag(counts: DataFrame, rule: TrendRule) -> DataFrame:
    end = timestamp_seconds(unix_seconds("window_start") + rule.window_seconds)
    return counts.select(
        "product_id",
        "window_start",
        end.alias("window_end"),
        "click_count",
        (col("click_count") >= rule.threshold).alias("alert_trend"),
    )


def _aggregate_window_counts(events: DataFrame, rule: TrendRule) -> DataFrame:
    """Compute `click_count` and `last_arrival` per product and window.

    Events are pre-aggregated per slide interval, reducing even the hottest product to one row per
    slide. Those rows are partitioned by product, so exploding them into overlapping windows avoids
    the extra shuffle that Spark's `window` would require.
    """
    slide_counts = (
        filter_engagement_events(events)
        .groupBy(
            "product_id", time_bucket("event_ts", rule.slide_seconds).alias("slide")
        )
        .agg(count("*").alias("events"), F.max("arrived_at").alias("arrival"))
        # An explicit count stops Spark from coalescing partitions that are about to grow fivefold.
        .repartition(get_shuffle_partitions(events), "product_id")
    )
    first_slides = sequence(col("slide") - rule.windows_per_event + 1, "slide")
    start = timestamp_seconds(col("first_slide") * rule.slide_seconds)
    return (
        slide_counts.withColumn("first_slide", explode(first_slides))
        .groupBy("product_id", start.alias("window_start"))
        .agg(
            F.sum("events").alias("click_count"), F.max("arrival").alias("last_arrival")
        )
    )


def compute_sliding_counts(
    events: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the engagement count and trend flag per product and window over the full history."""
    return _with_trend_flag(_aggregate_window_counts(events, rule), rule)


def compute_incremental_counts(
    events: DataFrame, since: Column, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return the `compute_sliding_counts` rows affected by events arriving at or after `since`.

    Events too old to share a window with any of the new events are not reprocessed.
    """
    new_events = filter_engagement_events(events).where(col("arrived_at") >= since)
    cutoff_ts = new_events.agg(
        F.min("event_ts") - timedelta(seconds=rule.window_seconds)
    ).scalar()
    counts = _aggregate_window_counts(events.where(col("event_ts") > cutoff_ts), rule)
    return _with_trend_flag(counts.where(col("last_arrival") >= since), rule)


def compute_streaming_sliding_counts(
    events: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Streaming version of `compute_sliding_counts`. Only engagement advances the watermark."""
    watermarked = filter_engagement_events(events).withWatermark(
        "event_ts", f"{rule.tolerance_seconds} seconds"
    )
    window = F.window(
        "event_ts", f"{rule.window_seconds} seconds", f"{rule.slide_seconds} seconds"
    )
    counts = watermarked.groupBy("product_id", window).agg(
        count("*").alias("click_count")
    )
    return _with_trend_flag(
        counts.withColumn("window_start", col("window.start")), rule
    )


def find_trending_periods(
    events: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each product's overlapping or adjacent trending windows into continuous periods.

    A product has at most one window per slide, regardless of its event volume.
    """
    alerts = compute_sliding_counts(events.where("product_id IS NOT NULL"), rule).where(
        "alert_trend"
    )
    product_window = Window.partitionBy("product_id").orderBy("window_start")
    follows_gap = col("window_start") > lag("window_end").over(product_window)
    return (
        alerts.withColumn("follows_gap", follows_gap)
        .withColumn("spell_no", count_if("follows_gap").over(product_window))
        .groupBy("product_id", "spell_no")
        .agg(
            F.min("window_start").alias("spell_start"),
            F.max("window_end").alias("spell_end"),
            count("*").alias("alert_windows"),
            F.max("click_count").alias("peak_count"),
        )
        .drop("spell_no")
    )


def compute_trend_conversion(
    events: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the checkout count and revenue for each trending period.

    Periods align with slide boundaries, which turns the range join into an equi-join.
    """
    periods = find_trending_periods(events, rule)
    start, end = (
        time_bucket(name, rule.slide_seconds) for name in ("spell_start", "spell_end")
    )
    sales = (
        filter_by_action(filter_events_with_id(events), CHECKOUT)
        .groupBy(
            "product_id", time_bucket("event_ts", rule.slide_seconds).alias("slide")
        )
        .agg(count("*").alias("checkouts"), F.sum("price").alias("revenue"))
    )
    return (
        periods.withColumn("slide", explode(sequence(start, end - 1)))
        .join(sales, ["product_id", "slide"], "left")
        .groupBy(*periods.columns)
        .agg(
            expr("coalesce(sum(checkouts), 0) AS checkouts"),
            expr("coalesce(sum(revenue), 0) AS revenue"),
        )
    )


def audit_late_events(events: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Summarize the lateness and missed windows of engagement events per arrival hour.

    Lateness is measured against the high-water mark (`front`): the maximum event time among all
    earlier arrivals. Ties in arrival time are ordered by event time, so events that arrive
    together cannot make each other late.
    """
    arrival_counts = (
        filter_engagement_events(events).groupBy("arrived_at", "event_ts").count()
    )
    high_water_marks = Sequences([], ["arrived_at", "event_ts"]).scan_ranges(
        arrival_counts, front=before.max("event_ts")
    )
    lag_seconds = greatest(seconds_between("event_ts", "front"), lit(0.0))
    cutoff_slide = floor(
        (unix_seconds("front") - rule.tolerance_seconds) / rule.slide_seconds
    )
    slides_late = greatest(
        cutoff_slide - time_bucket("event_ts", rule.slide_seconds), lit(0)
    )
    missed_windows = least(slides_late, lit(rule.windows_per_event))

    def weighted_sum(metric: Column) -> Column:
        return F.sum(col("count") * metric.cast("bigint"))

    return high_water_marks.groupBy(
        floor_time("arrived_at", HOUR).alias("arrival_hour")
    ).agg(
        F.sum("count").alias("events"),
        weighted_sum(lag_seconds > 0).alias("out_of_order"),
        weighted_sum(lag_seconds > rule.tolerance_seconds).alias("late"),
        weighted_sum(missed_windows == rule.windows_per_event).alias("dropped"),
        weighted_sum(missed_windows).alias("missed_windows"),
        F.max(lag_seconds).alias("max_behind_seconds"),
    )

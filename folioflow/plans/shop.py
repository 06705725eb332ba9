"""Queries on the shop's events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, zeroifnull

from folioflow.concurrency import run_concurrently
from folioflow.functions.clock import DAY, floor_time, utc_date
from folioflow.jobs.alerts import refresh_alerts
from folioflow.jobs.warehouse import LOGISTICS_FACTS, PRODUCT_FACTS, load_warehouse
from folioflow.operators.shop import alerts, events, facts, trends
from folioflow.sources.event_log import (
    ARRIVAL_DATE,
    read_archive,
    read_feed,
    restore_byte_order_marks,
)
from folioflow.sources.stores import get_alert_table
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.workspace import (
    materialize,
    make_scratch_path,
    generate_unique_name,
)
from folioflow.streaming.landing import start_archive, start_feed, start_landing
from folioflow.streaming.runner import await_all
from folioflow.streaming.shop import (
    get_funnel_table,
    start_funnel_stream,
    start_trend_alerts,
)


def _read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def land_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw log, then count the lines in each archive partition and in the live feed."""
    work_dir = make_scratch_path(spark, "landing")
    log_stream = read_table_stream(spark, data_dir, "shop_log")
    await_all(
        start_landing(
            log_stream,
            f"{work_dir}/archive",
            f"{work_dir}/live",
            f"{work_dir}/progress",
        )
    )
    archive_lines, feed_lines = run_concurrently(
        spark,
        lambda: restore_byte_order_marks(read_archive(spark, f"{work_dir}/archive")),
        lambda: restore_byte_order_marks(read_feed(spark, f"{work_dir}/live")),
    )
    agg_exprs = (
        count("*").alias("lines"),
        count_distinct("line").alias("distinct_lines"),
        zeroifnull(F.sum(length("line"))).alias("characters"),
    )
    daily_counts = archive_lines.groupBy(
        col(ARRIVAL_DATE).cast("string").alias("folder")
    ).agg(*agg_exprs)
    return daily_counts.unionByName(
        feed_lines.agg(lit("live").alias("folder"), *agg_exprs)
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log into typed events with their event and arrival dates."""
    return events.clean_events(
        read_table(spark, data_dir, "shop_log", spread=True)
    ).select(
        "line_id",
        "event_id",
        "event_ts",
        "dt",
        utc_date("arrived_at").alias(ARRIVAL_DATE),
        "user_id",
        "product_id",
        "product_name",
        "category",
        "action",
        "price",
        "delivery_status",
    )


def _load_fact_table(
    spark: SparkSession, data_dir: str, table: str, as_of: str | None
) -> DataFrame:
    work_dir = make_scratch_path(spark, "warehouse")
    database = generate_unique_name("shop")
    log_stream = read_table_stream(spark, data_dir, "shop_log")
    start_archive(
        log_stream, f"{work_dir}/archive", f"{work_dir}/progress"
    ).awaitTermination()
    as_of_date = date.fromisoformat(as_of) if as_of else None
    load_date = load_warehouse(
        spark, f"{work_dir}/archive", database, as_of_date, f"{work_dir}/tables"
    )
    fact_table = materialize(spark.table(f"{database}.{table}"))
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return fact_table.select(lit(load_date).alias("load_date"), "*")


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Archive the raw log, run the nightly load, and return the product fact table."""
    return _load_fact_table(spark, data_dir, PRODUCT_FACTS, as_of)


def daily_logistics_load(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Archive the raw log, run the nightly load, and return the logistics fact table."""
    return _load_fact_table(spark, data_dir, LOGISTICS_FACTS, as_of)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts, revenue, distinct users and conversion rate per product."""
    return facts.compute_product_performance(_read_shop_events(spark, data_dir))


def logistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checkout count and value by day and the buyer's delivery status."""
    return facts.compute_logistics_summary(_read_shop_events(spark, data_dir))


def join_checkout_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each checkout to all delivery updates for the same buyer."""
    return facts.join_checkouts_with_deliveries(_read_shop_events(spark, data_dir))


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user counts per product, per category and overall."""
    return facts.approx_unique_buyers(_read_shop_events(spark, data_dir))


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement and a trend flag per product and sliding window over the full history."""
    return trends.compute_sliding_counts(_read_shop_events(spark, data_dir))


def trend_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's trending periods and the sales made during them."""
    return trends.compute_trend_conversion(_read_shop_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order arrivals and how many trend windows they would miss in streaming."""
    return trends.audit_late_events(_read_shop_events(spark, data_dir))


def upsert_alert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts from before the last arrival day, then upsert that day's changes."""
    history = _read_shop_events(spark, data_dir)
    alerts_dir = make_scratch_path(spark, "alerts")
    last_day = history.agg(floor_time(F.max("arrived_at"), DAY)).scalar()
    refresh_alerts(history.where(col("arrived_at") < last_day), alerts_dir)
    refresh_alerts(history, alerts_dir, since=last_day)
    return alerts.rows_to_cells(get_alert_table(spark, alerts_dir).read())


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming trend job on the raw log and return the alerts for closed windows."""
    work_dir = make_scratch_path(spark, "trends")
    feed_dir = f"{work_dir}/live"
    alerts_dir = f"{work_dir}/alerts"
    log_stream = read_table_stream(spark, data_dir, "shop_log")
    start_feed(log_stream, feed_dir, f"{work_dir}/feed_progress").awaitTermination()
    # The feed was bulk loaded, so its files are not in time order. Read them as one micro-batch.
    query = start_trend_alerts(
        spark, feed_dir, alerts_dir, f"{work_dir}/progress", files_per_batch=None
    )
    query.awaitTermination()
    return alerts.rows_to_alerts(get_alert_table(spark, alerts_dir).read())


def stream_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into the daily product funnel table and return it."""
    work_dir = make_scratch_path(spark, "funnel")
    stream = read_table_stream(spark, data_dir, "shop_events")
    start_funnel_stream(
        stream, f"{work_dir}/funnel", f"{work_dir}/progress"
    ).awaitTermination()
    return get_funnel_table(spark, f"{work_dir}/funnel").read()

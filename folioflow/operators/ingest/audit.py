"""Ingest audit metrics: throughput, consumer lag and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    substring_index,
    timestamp_seconds,
    try_divide,
)

from folioflow.functions.clock import ceil_time_bucket, seconds_between
from folioflow.operators.ingest.routing import validate_messages
from folioflow.operators.ingest.topics import QUESTIONS_TOPIC, filter_by_topic
from folioflow.operators.sequences import Sequences, before, overall, cumulative
from folioflow.sources.workspace import materialize

BATCH_SIZE = 100
LAG_STEP_SECONDS = 10
COMMIT_METRIC = "ingest_committed_offset"


def compute_batch_metrics(feed: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Count stored and dead-letter messages per offset batch, with running totals and throughput."""
    batches = (
        validate_messages(feed)
        .select("message_id", "partition_no", "offset_no", "sent_at", "motivo")
        .distinct()
        .groupBy("partition_no", floor(col("offset_no") / batch_size).alias("batch_no"))
        .agg(
            expr("max(sent_at) AS closed_at"),
            expr("count_if(motivo IS NULL) AS stored"),
            expr("count(motivo) AS dead"),
        )
    )
    running_totals = Sequences(
        [], ["closed_at", "partition_no", "batch_no"]
    ).scan_ranges(
        batches,
        total_stored=cumulative.sum("stored"),
        total_dead=cumulative.sum("dead"),
    )
    start_time = filter_by_topic(feed, QUESTIONS_TOPIC).agg(F.min("sent_at")).scalar()
    throughput = try_divide("total_stored", seconds_between(start_time, "closed_at"))
    return running_totals.withColumn("docs_per_second", coalesce(throughput, lit(0.0)))


def count_deliveries(validated: DataFrame, write_seconds: float) -> DataFrame:
    """Return a batch's stored and dead-letter counts, throughput and next offset per partition.

    Messages read from a directory have no offsets, so `message_id` is used instead.
    """
    offset_column = "offset_no" if "offset_no" in validated.columns else "message_id"
    stored_count = count_if(isnull("motivo"))
    return validated.groupBy("partition_no").agg(
        stored_count.alias("stored"),
        count("motivo").alias("dead"),
        (F.max(offset_column) + 1).alias("next_offset"),
        current_timestamp().alias("written_at"),
        lit(write_seconds).alias("write_seconds"),
        (stored_count / write_seconds).alias("docs_per_second"),
    )


def aggregate_ingest_counters(batches: DataFrame) -> DataFrame:
    """Aggregate `count_deliveries` results by partition, plus a total row with a null partition."""
    counters = batches.groupBy("partition_no").agg(
        F.sum("stored").alias("stored"),
        F.sum("dead").alias("dead"),
        F.max("next_offset").alias("next_offset"),
    )
    total_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in counters.columns[1:]
    )
    return counters.unionByName(
        counters.selectExpr(*total_exprs), allowMissingColumns=True
    )


def _compute_offset_changes(
    feed: DataFrame, samples: DataFrame, step_seconds: int
) -> DataFrame:
    """Return the new `log_end` and latest `commit` per partition and `tick` that updates either."""
    sent_offsets = filter_by_topic(feed, QUESTIONS_TOPIC).select(
        "partition_no",
        ceil_time_bucket("sent_at", step_seconds).alias("tick"),
        "offset_no",
    )
    commits = (
        samples.where((col("metric") == COMMIT_METRIC) & isnotnull("value"))
        .withColumn("partition_no", col("label").try_cast("int"))
        .where("CAST(partition_no AS STRING) = label")
        .select(
            "partition_no",
            ceil_time_bucket("ts", step_seconds).alias("tick"),
            struct("ts", "value").alias("commit"),
        )
    )
    return (
        sent_offsets.unionByName(commits, allowMissingColumns=True)
        .groupBy("partition_no", "tick")
        .agg(expr("max(offset_no) + 1 AS log_end"), F.max("commit").alias("commit"))
    )


def consumer_lag(
    feed: DataFrame, samples: DataFrame, step_seconds: int = LAG_STEP_SECONDS
) -> DataFrame:
    """Count sent but uncommitted messages at each time step in which a message was sent.

    Offsets and commits are pre-aggregated to one row per partition and tick, so the cost of the
    as-of lookup is independent of message volume. Lag is forward-filled by step number rather than
    by time, so long idle periods and outlier timestamps add no cost.
    """
    offset_changes = materialize(_compute_offset_changes(feed, samples, step_seconds))
    ticks = Sequences([], ["tick"]).scan_ranges(
        offset_changes.groupBy("tick").agg(expr("count(log_end) > 0 AS is_step")),
        step=before.count("is_step"),
        steps=overall.count("is_step"),
    )
    ticks = ticks.fillna({"step": 0})
    partition_window = Window.partitionBy("partition_no").orderBy("tick")
    committed_offset = greatest(
        floor(F.max("commit").over(partition_window)["value"]), lit(0)
    )
    lags = (
        offset_changes.join(ticks, "tick")
        .select(
            "step",
            coalesce(lead("step").over(partition_window), "steps").alias("next_change"),
            (F.max("log_end").over(partition_window) - committed_offset).alias("lag"),
        )
        .where("lag > 0 AND step < next_change")
        .selectExpr("explode(sequence(step, next_change - 1)) AS step", "lag")
    )
    return (
        ticks.where("is_step")
        .join(lags, "step", "left")
        .groupBy(timestamp_seconds(col("tick") * step_seconds).alias("step_ts"))
        .agg(
            expr("coalesce(sum(lag), 0) AS total_lag"),
            expr("coalesce(max(lag), 0) AS max_lag"),
            expr("count(lag) AS lagging_partitions"),
        )
    )


def reconcile(feed: DataFrame, questions: DataFrame) -> DataFrame:
    """Return sent, reprocessed, stored and lost counts per load, identified by its id prefix."""
    key_stats = (
        filter_by_topic(feed, QUESTIONS_TOPIC)
        .where("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("sent"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    return (
        key_stats.join(questions.select("id"), col("msg_key") == col("id"), "left")
        .groupBy(substring_index("msg_key", "-", 1).alias("prefix"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("sent").alias("sent"),
            count("*").alias("documents"),
            count("id").alias("stored"),
            seconds_between(F.min("first_sent"), F.max("last_sent")).alias("duration"),
        )
        .selectExpr(
            "prefix",
            "deliveries",
            "sent",
            "deliveries - sent AS reprocessed",
            "documents",
            "stored",
            "documents - stored AS lost",
            "try_divide(stored, duration) AS docs_per_second",
        )
    )

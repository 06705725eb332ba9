"""Queries on the message log and its ingestion into the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from folioflow.functions.clock import parse_instant
from folioflow.jobs.migration import migrate, create_table_if_absent
from folioflow.jobs.publishing import publish_lines
from folioflow.jobs.reports import write_lag_report
from folioflow.jobs.store import load_documents, merge_messages, quarantine_messages
from folioflow.operators.ingest import audit, validation
from folioflow.operators.ingest.topics import (
    QUESTIONS_TOPIC,
    REJECTS_TOPIC,
    deduplicate_messages,
    filter_by_topic,
)
from folioflow.sources.document_schema import CATCH_ALL_FIELD
from folioflow.sources.messages import read_messages
from folioflow.sources.stores import (
    get_dead_letter_table,
    document_store,
    get_ingest_metrics_table,
)
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.workspace import make_scratch_path
from folioflow.streaming.documents import start_ingest


def _read_question_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_feed", spread=True)


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message as JSON against the document schema and report where it fails."""
    return validation.verdicts(
        filter_by_topic(_read_question_feed(spark, data_dir), QUESTIONS_TOPIC)
    )


def reject_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unknown fields that would make the store reject otherwise valid documents."""
    return validation.unknown_fields(
        filter_by_topic(_read_question_feed(spark, data_dir), QUESTIONS_TOPIC)
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages, with reason and origin, to the dead-letter table and return it."""
    dead_letter_dir = make_scratch_path(spark, "dead_letters")
    quarantine_messages(_read_question_feed(spark, data_dir), dead_letter_dir)
    return get_dead_letter_table(spark, dead_letter_dir).read()


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged documents and rejects as keyed messages and return their routing."""
    feed = _read_question_feed(spark, data_dir)
    documents, rejects = (
        deduplicate_messages(feed, topic).selectExpr("message_id AS line_no", "payload")
        for topic in (QUESTIONS_TOPIC, REJECTS_TOPIC)
    )
    work_dir = make_scratch_path(spark, "publishing")
    destinations = (f"{work_dir}/questions", f"{work_dir}/dead_letters")
    publish_lines(documents, rejects, *destinations)
    return read_messages(spark, *destinations).selectExpr(
        "message_id",
        "topic AS destination",
        "msg_key AS message_key",
        "motivo",
        "origem",
        "partition_no AS out_partition",
    )


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the document store and return each document's outcome."""
    questions = read_table(spark, data_dir, "questions", spread=True)
    store_dir = make_scratch_path(spark, "store")
    load_documents(questions, store_dir)
    merge_messages(_read_question_feed(spark, data_dir), store_dir)
    existing_ids = questions.selectExpr("id", "true AS was_stored")
    merged = document_store(spark, store_dir).read().join(existing_ids, "id", "left")
    return merged.selectExpr(
        "id",
        "IF(message_id IS NULL, 'kept', IF(was_stored, 'replaced', 'inserted')) AS outcome",
        "message_id",
        "ano",
        "curso",
        "grau",
        "anulada",
        "enunciado",
        "fonte_metadados",
        "extrator_versao",
    )


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into an empty store and return the stored documents."""
    work_dir = make_scratch_path(spark, "ingest")
    messages = read_table_stream(spark, data_dir, "question_feed", spread=True)
    start_ingest(
        messages, f"{work_dir}/store", f"{work_dir}/dead", f"{work_dir}/progress"
    ).awaitTermination()
    documents = document_store(spark, f"{work_dir}/store").read()
    return documents.select(
        "id",
        "message_id",
        "ano",
        "curso",
        "grau",
        "anulada",
        "texto_base",
        "enunciado",
        "gabarito",
        "extrator_versao",
    )


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream and return each partition's persisted counters and offset."""
    work_dir = make_scratch_path(spark, "ingest")
    messages = read_table_stream(spark, data_dir, "question_feed", spread=True)
    ingest_dirs = (f"{work_dir}/store", f"{work_dir}/dead", f"{work_dir}/progress")
    start_ingest(
        messages, *ingest_dirs, metrics_dir=f"{work_dir}/metrics"
    ).awaitTermination()
    return audit.aggregate_ingest_counters(
        get_ingest_metrics_table(spark, f"{work_dir}/metrics").read()
    )


def migrate_during_ingest(
    spark: SparkSession, data_dir: str, cutover: str | None = None
) -> DataFrame:
    """Ingest through an alias, migrate the store midway, and read the result through the alias.

    Messages sent at or before the `cutover` timestamp are ingested before the migration.
    `cutover` defaults to the midpoint of the log's time range.
    """
    work_dir = make_scratch_path(spark, "archive")
    feed = filter_by_topic(_read_question_feed(spark, data_dir), QUESTIONS_TOPIC)
    alias, old_dir, new_dir = (
        f"{work_dir}/questions{suffix}" for suffix in ("", "_v1", "_v2")
    )
    midpoint_expr = "timestamp_micros((unix_micros(min(sent_at)) + unix_micros(max(sent_at))) DIV 2)"
    cutover_ts = (
        parse_instant(lit(cutover))
        if cutover
        else feed.selectExpr(midpoint_expr).scalar()
    )

    def ingest(new_messages: DataFrame) -> None:
        new_messages.write.parquet(f"{work_dir}/question_feed.parquet", mode="append")
        messages = read_table_stream(spark, work_dir, "question_feed")
        start_ingest(
            messages, alias, f"{work_dir}/dead", f"{work_dir}/progress"
        ).awaitTermination()

    create_table_if_absent(
        read_table(spark, data_dir, "questions", spread=True), old_dir, alias
    )
    ingest(feed.where(col("sent_at") <= cutover_ts))
    migrate(spark, old_dir, new_dir, alias)
    ingest(feed.where(col("sent_at") > cutover_ts))
    old_documents = document_store(spark, old_dir).read()
    old_ids = old_documents.selectExpr(
        "id", "true AS in_old", "message_id AS old_message_id"
    )
    current_documents = (
        document_store(spark, alias)
        .read()
        .join(old_ids, "id", "left")
        .fillna(False, "in_old")
    )
    return current_documents.select(
        "id",
        "message_id",
        "in_old",
        "old_message_id",
        "ano",
        "curso",
        "enunciado",
        "padrao_resposta",
        CATCH_ALL_FIELD,
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and dead-lettered messages per batch, with running totals and throughput."""
    return audit.compute_batch_metrics(_read_question_feed(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of consumer lag over time."""
    feed = read_table(spark, data_dir, "question_feed")
    samples = read_table(spark, data_dir, "metric_samples")
    return write_lag_report(feed, samples, make_scratch_path(spark, "lag"))


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sent, resent, stored and lost counts for each id prefix."""
    feed = read_table(spark, data_dir, "question_feed")
    return audit.reconcile(feed, read_table(spark, data_dir, "questions"))

"""Stream document messages into the document store and the search index."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from folioflow.concurrency import run_concurrently
from folioflow.operators.ingest.audit import count_deliveries
from folioflow.operators.ingest.routing import (
    validate_messages,
    get_latest_documents,
    build_document_dead_letters,
)
from folioflow.sources.index_store import IndexStore
from folioflow.sources.messages import send_to_kafka, read_message_stream
from folioflow.sources.rules import TextRules
from folioflow.sources.stores import (
    get_dead_letter_table,
    document_store,
    get_ingest_metrics_table,
    resolve_alias,
)
from folioflow.sources.workspace import materialize
from folioflow.streaming.runner import start_foreach_batch, start_foreach_batch_with_id

INGEST_METRICS = "ingest"


def start_ingest(
    messages: DataFrame,
    store_dir: str,
    dead_letters_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
    metrics_dir: str | None = None,
) -> StreamingQuery:
    """Upsert valid documents by ID and dead-letter rejected messages without stopping the stream.

    Both writes are keyed, so replaying a batch or the whole topic is idempotent. If `store_dir` is
    an alias, it is resolved for each batch.

    Per-batch counts are reported in the query progress under `INGEST_METRICS`. To persist them
    across restarts, set `metrics_dir` to a metrics table path (see `get_ingest_metrics_table`).
    """
    spark = messages.sparkSession
    dead_letter_table = get_dead_letter_table(spark, dead_letters_dir)
    validated_messages = (
        validate_messages(messages)
        .withColumn("payload", expr("IF(motivo IS NULL, NULL, payload)"))
        .observe(
            INGEST_METRICS,
            expr("count_if(motivo IS NULL) AS stored"),
            expr("count(motivo) AS dead"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated_batch = materialize(batch)
        start_time = time.perf_counter()
        run_concurrently(
            batch.sparkSession,
            lambda: _upsert_documents(get_latest_documents(validated_batch), store_dir),
            lambda: dead_letter_table.insert_new(
                build_document_dead_letters(validated_batch)
            ),
        )
        if metrics_dir:
            counts = count_deliveries(
                validated_batch, write_seconds=time.perf_counter() - start_time
            )
            batch_columns = {"stream": lit(checkpoint_dir), "batch_no": lit(batch_id)}
            get_ingest_metrics_table(spark, metrics_dir).upsert(
                counts.withColumns(batch_columns)
            )

    return start_foreach_batch_with_id(
        validated_messages, write_batch, checkpoint_dir, poll_interval
    )


def _upsert_documents(documents: DataFrame, store_dir: str) -> None:
    """Upsert the documents, retrying if a migration repoints the alias during the write."""
    spark = documents.sparkSession
    last_written_dir = None
    while (table_dir := resolve_alias(spark, store_dir)) != last_written_dir:
        document_store(spark, table_dir).upsert(documents)
        last_written_dir = table_dir


def start_index_updates(
    messages: DataFrame,
    index_dir: str,
    rules: TextRules,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts valid documents into an existing search index."""
    index = IndexStore(messages.sparkSession, index_dir)

    def write_batch(batch: DataFrame) -> None:
        index.update(get_latest_documents(batch), rules)

    return start_foreach_batch(
        validate_messages(messages), write_batch, checkpoint_dir, poll_interval
    )


def start_kafka_relay(
    spark: SparkSession,
    messages_dir: str,
    bootstrap_servers: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Forward messages from a directory to Kafka with at-least-once delivery.

    Messages can only be ordered within a batch, so the batch size is unlimited by default.
    """

    def write_batch(batch: DataFrame) -> None:
        send_to_kafka(batch, bootstrap_servers)

    messages = read_message_stream(spark, messages_dir, files_per_batch)
    return start_foreach_batch(messages, write_batch, checkpoint_dir, poll_interval)

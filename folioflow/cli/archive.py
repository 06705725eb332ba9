"""Commands for extracting, storing, labelling and indexing exam documents."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.jobs import labelling, migration
from folioflow.jobs import store as store_jobs
from folioflow.jobs.extraction import open_extraction, write_extraction
from folioflow.jobs.manifest import write_manifest
from folioflow.jobs.publishing import publish_extraction
from folioflow.operators.classify.samples import LABELLED_YEAR
from folioflow.operators.ingest.topics import QUESTIONS_TOPIC
from folioflow.sources.downloads import list_downloads
from folioflow.sources.index_store import IndexStore
from folioflow.sources.messages import (
    KAFKA_MESSAGES_PER_BATCH,
    read_kafka_stream,
    read_message_stream,
)
from folioflow.sources.rules import read_rules
from folioflow.sources.stores import read_corpus
from folioflow.sources.tables import FILES_PER_BATCH, read_table, write_table
from folioflow.streaming.documents import (
    start_index_updates,
    start_ingest,
    start_kafka_relay,
)


def _open_message_stream(
    spark: SparkSession, folder: str | None, servers: str | None, batch_size: int | None
) -> DataFrame:
    if bool(folder) == bool(servers):
        raise SystemExit("Give either --messages or --kafka.")
    if folder:
        return read_message_stream(spark, folder, batch_size or FILES_PER_BATCH)
    return read_kafka_stream(
        spark, servers, QUESTIONS_TOPIC, batch_size or KAFKA_MESSAGES_PER_BATCH
    )


def _build_index_config(
    spark: SparkSession, data: str, index: str | None
) -> store_jobs.IndexConfig | None:
    return (
        store_jobs.IndexConfig(IndexStore(spark, index), read_rules(spark, data))
        if index
        else None
    )


def build_manifest(spark: SparkSession, data: str, output: str) -> None:
    """Write a manifest of the exam files linked from the stored listing pages."""
    write_manifest(read_table(spark, data, "listing_pages", spread=True), output)


def list_files(spark: SparkSession, downloads: str, data: str) -> None:
    """Overwrite the exam_files table with a listing of the download directory."""
    write_table(list_downloads(spark, downloads), data, "exam_files")


def extract(spark: SparkSession, data: str, output: str) -> None:
    """Parse decoded exam files into documents, rejected records and a per-booklet report."""
    write_extraction(open_extraction(spark, data), output)


def publish(
    spark: SparkSession, extraction: str, messages: str, dead_letters: str
) -> None:
    """Publish valid extracted documents as keyed messages and dead-letter the rest."""
    counts = publish_extraction(spark, extraction, messages, dead_letters)
    print(f"Published {counts.published}, dead-lettered {counts.dead_lettered}.")


def relay(
    spark: SparkSession,
    messages: str,
    kafka: str,
    progress: str,
    poll: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Forward messages or dead letters from a directory to Kafka."""
    start_kafka_relay(
        spark, messages, kafka, progress, poll, batch_size
    ).awaitTermination()


def ingest(
    spark: SparkSession,
    store: str,
    dead_letters: str,
    progress: str,
    messages: str | None = None,
    kafka: str | None = None,
    poll: str | None = None,
    batch_size: int | None = None,
    metrics: str | None = None,
) -> None:
    """Ingest document messages from a directory or Kafka into the store."""
    stream_df = _open_message_stream(spark, messages, kafka, batch_size)
    start_ingest(
        stream_df, store, dead_letters, progress, poll, metrics
    ).awaitTermination()


def load_store(
    spark: SparkSession, data: str, store: str, index: str | None = None
) -> None:
    """Fully reload the store, and its index if specified, from the questions table."""
    questions_df = read_table(spark, data, "questions")
    store_jobs.load_documents(
        questions_df, store, _build_index_config(spark, data, index)
    )


def merge(
    spark: SparkSession,
    data: str,
    store: str,
    dead_letters: str,
    index: str | None = None,
) -> None:
    """Merge the question_feed table into the store and index, and quarantine rejected messages."""
    feed_df = read_table(spark, data, "question_feed", spread=True)
    store_jobs.merge_messages(feed_df, store, _build_index_config(spark, data, index))
    store_jobs.quarantine_messages(feed_df, dead_letters)


def purge(
    spark: SparkSession, store: str, prefixes: list[str], index: str | None = None
) -> None:
    """Delete documents matching any of the ID prefixes from the store and index."""
    store_jobs.delete_by_id_prefix(
        spark, store, prefixes, IndexStore(spark, index) if index else None
    )


def unify_names(spark: SparkSession, store: str) -> None:
    """Standardize each course name in the store to its most frequent spelling."""
    store_jobs.standardize_course_names(spark, store)


def backfill(
    spark: SparkSession, data: str, store: str, output: str, year: int = LABELLED_YEAR
) -> None:
    """Infer missing competences in the store from one year's official labels and write a report."""
    labelling.backfill_competences(spark, store, output, read_rules(spark, data), year)


def build_index(
    spark: SparkSession, data: str, index: str, store: str | None = None
) -> None:
    """Rebuild the search index from the store, or from the questions table if no store is given."""
    IndexStore(spark, index).rebuild(
        read_corpus(spark, data, store), read_rules(spark, data)
    )


def watch_index(
    spark: SparkSession,
    data: str,
    index: str,
    progress: str,
    messages: str | None = None,
    kafka: str | None = None,
    poll: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Incrementally update the search index from document messages in a directory or Kafka."""
    stream_df = _open_message_stream(spark, messages, kafka, batch_size)
    start_index_updates(
        stream_df, index, read_rules(spark, data), progress, poll
    ).awaitTermination()


def create_alias(
    spark: SparkSession, table: str, alias: str, data: str | None = None
) -> None:
    """Create a store alias if it does not exist. The alias can be passed to any --store option.

    A missing store is created first: from the questions table if --data is given, otherwise empty.
    """
    documents_df = read_corpus(spark, data) if data else spark.range(0).select()
    migration.create_table_if_absent(documents_df, table, alias)


def migrate(
    spark: SparkSession, old: str, new: str, alias: str, drop_old: bool = False
) -> None:
    """Copy a store, adding a catch-all text field, then validate the copy and switch the alias."""
    print(f"Copied {migration.migrate(spark, old, new, alias, drop_old)} documents.")

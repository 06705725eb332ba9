"""Publish extraction output files as keyed messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from folioflow.jobs.extraction import DOCUMENTS, EXTRACTION, REJECTS
from folioflow.operators.ingest.routing import (
    FROM_EXTRACTOR,
    TOPIC_PARTITIONS,
    build_outgoing_messages,
)
from folioflow.operators.ingest.topics import (
    DEAD_LETTERS_TOPIC,
    QUESTIONS_TOPIC,
    filter_by_topic,
)
from folioflow.sources.messages import read_numbered_lines, publish_idempotently
from folioflow.sources.versions import get_current_output_path
from folioflow.sources.workspace import materialize, materialization_scope


class PublishCounts(NamedTuple):
    """Number of lines routed to each destination."""

    published: int
    dead_lettered: int


@materialization_scope()
def publish_lines(
    documents: DataFrame,
    rejects: DataFrame,
    messages_dir: str,
    dead_letters_dir: str,
    partitions: int = TOPIC_PARTITIONS,
    run_id: str | None = None,
    rejects_after: int = 0,
) -> PublishCounts:
    """Publish valid documents to `messages_dir`, and dead-letter invalid lines and rejects.

    Input rows are (line_no, payload). A message id is the line number (plus `rejects_after` for
    rejects), offset by the ids already published, so documents from later runs take precedence.
    Publishing is idempotent per `run_id`, which defaults to a checksum of the lines.
    """
    if messages_dir.rstrip("/") == dead_letters_dir.rstrip("/"):
        raise ValueError("Messages and dead letters need a folder each.")
    id_offset = when(col("origem") == FROM_EXTRACTOR, rejects_after).otherwise(0)
    messages = materialize(
        build_outgoing_messages(documents, rejects, partitions)
        .withColumn("message_id", col("line_no") + id_offset)
        .drop("line_no")
    )
    *counts, max_message_id, checksum = messages.selectExpr(
        "count_if(motivo IS NULL)",
        "count(motivo)",
        "coalesce(max(message_id), 0)",
        "hex(coalesce(bit_xor(xxhash64(message_id, origem, payload)), 0))",
    ).first()
    messages_by_dir = {
        messages_dir: filter_by_topic(messages, QUESTIONS_TOPIC),
        dead_letters_dir: filter_by_topic(messages, DEAD_LETTERS_TOPIC),
    }
    publish_idempotently(
        messages.sparkSession, run_id or checksum, messages_by_dir, max_message_id
    )
    return PublishCounts(*counts)


@materialization_scope()
def publish_files(
    spark: SparkSession,
    folder: str,
    messages_dir: str,
    dead_letters_dir: str,
    run_id: str | None = None,
) -> PublishCounts:
    """Publish the JSON Lines files in the `documents` and `rejects` subfolders, in that order."""
    documents = read_numbered_lines(spark, f"{folder}/{DOCUMENTS}")
    rejects = read_numbered_lines(spark, f"{folder}/{REJECTS}")
    destinations = (messages_dir, dead_letters_dir)
    return publish_lines(
        documents,
        rejects,
        *destinations,
        run_id=run_id,
        rejects_after=documents.count(),
    )


def publish_extraction(
    spark: SparkSession, output_dir: str, messages_dir: str, dead_letters_dir: str
) -> PublishCounts:
    """Publish the latest `write_extraction` output in `output_dir`, unless already published."""
    version_dir = get_current_output_path(spark, output_dir, EXTRACTION)
    version = version_dir.rpartition("/")[2]
    return publish_files(
        spark, version_dir, messages_dir, dead_letters_dir, run_id=version
    )

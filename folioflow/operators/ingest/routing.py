"""Route messages to the store, to a topic, or unmodified to the dead-letter queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    nullif,
    pmod,
    size,
    when,
)

from folioflow.functions.json_values import extract_json_string
from folioflow.functions.text import has_text
from folioflow.operators.ingest.topics import (
    DEAD_LETTERS_TOPIC,
    QUESTIONS_TOPIC,
    REJECTS_TOPIC,
    filter_by_topic,
)
from folioflow.operators.ingest.validation import MALFORMED, VALID, validate_documents
from folioflow.operators.ranking import first_per_key

TOPIC_PARTITIONS = 3

# The rejection reason for a valid document with unknown fields, and the dead-letter origins.
REJECTED_BY_STORE = "es_recusou"
FROM_CONSUMER = "consumidor"
FROM_EXTRACTOR = "extrator"
FROM_DOCUMENT_FILE = "questoes.jsonl"


def _extractor_reason() -> Column:
    return coalesce(extract_json_string("payload", "motivo"), lit(MALFORMED))


def validate_messages(feed: DataFrame) -> DataFrame:
    """Return document messages with their parsed `document` and rejection reason `motivo`, if any.

    Supports streaming DataFrames.
    """
    reason = coalesce(
        nullif("verdict", lit(VALID)),
        when(size("unknown_fields") > 0, REJECTED_BY_STORE),
    )
    messages = filter_by_topic(feed, QUESTIONS_TOPIC).drop("motivo", "origem")
    return validate_documents(messages).select(
        *messages.columns, reason.alias("motivo"), "document"
    )


def get_latest_documents(validated: DataFrame) -> DataFrame:
    """Return the accepted document with the highest `message_id` for each id."""
    accepted = validated.where("motivo IS NULL").select("document.*", "message_id")
    return first_per_key(accepted, ["id"], [desc("message_id")])


def _to_dead_letters(rejected: DataFrame, reason: Column, origin: str) -> DataFrame:
    return rejected.select(
        "message_id",
        "msg_key",
        "payload",
        reason.alias("motivo"),
        lit(origin).alias("origem"),
    ).distinct()


def build_document_dead_letters(validated: DataFrame) -> DataFrame:
    """Build one dead-letter record per rejected document message."""
    return _to_dead_letters(
        validated.where("motivo IS NOT NULL"), col("motivo"), FROM_CONSUMER
    )


def dead_letters(feed: DataFrame) -> DataFrame:
    """Build one dead-letter record per rejected document message and per extractor reject."""
    extractor_rejects = _to_dead_letters(
        filter_by_topic(feed, REJECTS_TOPIC), _extractor_reason(), FROM_EXTRACTOR
    )
    return build_document_dead_letters(validate_messages(feed)).unionByName(
        extractor_rejects
    )


def build_outgoing_messages(
    documents: DataFrame, rejects: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Convert the extractor's (line_no, payload) rows into keyed messages.

    Valid documents go to the questions topic. All other non-blank lines are dead-lettered with
    `motivo` and `origem`. The key is the record's id, falling back to its line number. Messages
    are hash-partitioned by key so that revisions of a document stay in order.
    """
    has_payload = has_text("payload")
    document_messages = validate_documents(documents.where(has_payload)).select(
        "line_no",
        "payload",
        coalesce("document.id", extract_json_string("payload", "id")).alias("id"),
        nullif("verdict", lit(VALID)).alias("motivo"),
        when(col("verdict") != VALID, FROM_DOCUMENT_FILE).alias("origem"),
    )
    reject_messages = rejects.where(has_payload).select(
        "line_no",
        "payload",
        extract_json_string("payload", "id").alias("id"),
        _extractor_reason().alias("motivo"),
        lit(FROM_EXTRACTOR).alias("origem"),
    )
    message_key = expr("coalesce(id, concat('linha-', line_no))")
    return document_messages.unionByName(reject_messages).select(
        "line_no",
        when(isnull("motivo"), QUESTIONS_TOPIC)
        .otherwise(DEAD_LETTERS_TOPIC)
        .alias("topic"),
        pmod(F.hash(message_key), lit(num_partitions)).alias("partition_no"),
        message_key.alias("msg_key"),
        "payload",
        "motivo",
        "origem",
    )

"""Topic names and filters for the message log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

QUESTIONS_TOPIC = "questions"
REJECTS_TOPIC = "rejects"
DEAD_LETTERS_TOPIC = "dead_letters"


def filter_by_topic(feed: DataFrame, topic: str) -> DataFrame:
    """Return all deliveries on a topic, including duplicates."""
    return feed.where(col("topic") == topic)


def deduplicate_messages(feed: DataFrame, topic: str) -> DataFrame:
    """Deduplicate a topic by `message_id`. Deliveries with the same id are exact copies."""
    return filter_by_topic(feed, topic).dropDuplicates(["message_id"])

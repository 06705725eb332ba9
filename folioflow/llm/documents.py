"""Helpers for joining operator results back to their source documents.

Operators work on narrow rows without the text column. Those rows carry a `doc_key` join key, which
identifies the document even if its id is null or shared with a different text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from folioflow.operators.ranking import first_per_key
from folioflow.sources.workspace import materialize

# Avoiding a shuffle of all texts justifies exceeding Spark's broadcast threshold. Keys are 16 bytes.
MAX_BROADCAST_KEYS = 1_000_000


def document_key() -> Column:
    """Build `doc_key`, a non-null struct of the document's id and text hash."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc_key")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Encode the column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def drop_documents(
    docs: DataFrame, excluded: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_key`, preserving all columns.

    Up to `max_broadcast_keys` keys are broadcast. Above that, a sort-merge join shuffles the texts.
    """
    keys = materialize(excluded.select("doc_key"))
    join_hint = "broadcast" if keys.count() <= max_broadcast_keys else "merge"
    return (
        _pack_rows_with_key(docs)
        .join(keys.hint(join_hint), "doc_key", "left_anti")
        .select("row.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per id and text, breaking ties by the hash of the other columns."""
    order_by = [xxhash64(to_json(col("row").dropFields("text")))]
    return first_per_key(_pack_rows_with_key(docs), ["doc_key"], order_by).select(
        "row.*"
    )


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row"))

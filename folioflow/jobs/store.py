"""Batch updates to the document store and its search index.

Each write is atomic and every operation is idempotent. If a job crashes between the store write
and the index write, rerunning it restores consistency.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from folioflow.operators.corpus.upkeep import (
    LOAD_TEST_PREFIXES,
    canonicalize_course_names,
    has_prefix,
)
from folioflow.operators.ingest.routing import (
    validate_messages,
    dead_letters,
    get_latest_documents,
)
from folioflow.sources.index_store import IndexStore
from folioflow.sources.rules import TextRules
from folioflow.sources.stores import get_dead_letter_table, document_store
from folioflow.sources.workspace import materialize, materialization_scope


class IndexConfig(NamedTuple):
    """A search index to keep in sync with the store, and its text analysis rules."""

    index: IndexStore
    rules: TextRules


def load_documents(
    questions: DataFrame, store_dir: str, indexing: IndexConfig | None = None
) -> None:
    """Overwrite the store with the given documents and rebuild the index, if configured."""
    store = document_store(questions.sparkSession, store_dir)
    store.replace(questions)
    if indexing:
        indexing.index.rebuild(store.read(), indexing.rules)


@materialization_scope()
def merge_messages(
    feed: DataFrame, store_dir: str, indexing: IndexConfig | None = None
) -> None:
    """Validate a batch of messages and upsert the valid documents into the store and index."""
    valid_documents = get_latest_documents(validate_messages(feed))
    if indexing:
        valid_documents = materialize(valid_documents)
        indexing.index.update(valid_documents, indexing.rules)
    document_store(feed.sparkSession, store_dir).upsert(valid_documents)


@materialization_scope()
def quarantine_messages(feed: DataFrame, dead_letters_dir: str) -> None:
    """Insert invalid messages and extractor rejects into the dead-letter table, if not present."""
    get_dead_letter_table(feed.sparkSession, dead_letters_dir).insert_new(
        dead_letters(feed)
    )


def delete_by_id_prefix(
    spark: SparkSession,
    store_dir: str,
    prefixes: Sequence[str] = LOAD_TEST_PREFIXES,
    index: IndexStore | None = None,
) -> None:
    """Delete documents whose id starts with any of `prefixes` from the store and index."""
    if index:
        index.delete(has_prefix(prefixes))
    store = document_store(spark, store_dir)
    store.replace(store.read().where(~has_prefix(prefixes)))


@materialization_scope()
def standardize_course_names(spark: SparkSession, store_dir: str) -> None:
    """Rewrite every course name in the store to the most frequent spelling for its slug."""
    store = document_store(spark, store_dir)
    store.replace(canonicalize_course_names(store.read()))

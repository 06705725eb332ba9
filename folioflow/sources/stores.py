"""Keyed tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.operators.corpus.upkeep import with_catch_all_text
from folioflow.sources.commits import CommitLog
from folioflow.sources.document_schema import CATCH_ALL_FIELD, DOCUMENT_SCHEMA
from folioflow.sources.filesystem import qualify_path
from folioflow.sources.keyed_table import KeyedTable
from folioflow.sources.tables import read_table

# The alert table's column families, mapped to their column qualifiers. All cells are strings.
ALERT_COLUMN_FAMILIES = {
    "cf_metrics": ("product_id", "click_count", "window_start", "window_end"),
    "cf_alerts": ("is_trend",),
}

_STORED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA.columns}, message_id BIGINT"


def resolve_alias(spark: SparkSession, path: str) -> str:
    """Return the table path an alias points to, or `path` itself if it is not an alias."""
    return CommitLog(spark, path).latest().get("alias_of", path)


def set_alias(spark: SparkSession, alias_dir: str, table_dir: str) -> None:
    """Atomically point `alias_dir` at the table in `table_dir`."""
    commit_log = CommitLog(spark, alias_dir)
    if "versions" in commit_log.latest():
        raise FileExistsError(f"{alias_dir} holds a table, so it cannot be an alias.")
    commit_log.append({"alias_of": qualify_path(spark, table_dir)})


def document_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of full documents keyed by id, each with its source `message_id`, if any.

    The row with the highest message_id is kept, regardless of write order. `path` may be an alias.
    """
    path = resolve_alias(spark, path)
    base_store = KeyedTable(
        spark, path, _STORED_DOCUMENT_SCHEMA, ["id"], newest_by="message_id"
    )
    return (
        get_catch_all_store(spark, path)
        if base_store.versions.label() == CATCH_ALL_FIELD
        else base_store
    )


def get_catch_all_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return a document store with a derived catch-all text column, identified by its label."""
    schema = f"{_STORED_DOCUMENT_SCHEMA}, {CATCH_ALL_FIELD} STRING"
    return KeyedTable(
        spark, path, schema, ["id"], "message_id", derive=with_catch_all_text
    )


def read_corpus(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read documents from `store_dir` if given, otherwise from the `questions` table."""
    if store_dir is None:
        return read_table(spark, data_dir, "questions", spread=True)
    store = document_store(spark, store_dir)
    if not store.versions.current():
        raise FileNotFoundError(f"There is no document store at {store_dir}.")
    return store.read()


def get_dead_letter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of raw rejected messages, with reason (`motivo`) and origin (`origem`)."""
    schema = "message_id BIGINT, msg_key STRING, payload STRING, motivo STRING, origem STRING"
    return KeyedTable(spark, path, schema, ["message_id"], clustered=True)


def get_ingest_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ingest counts and write durations per stream, batch and partition."""
    schema = (
        "stream STRING, batch_no BIGINT, partition_no INT, stored BIGINT, dead BIGINT,"
        " next_offset BIGINT, written_at TIMESTAMP, write_seconds DOUBLE, docs_per_second DOUBLE"
    )
    return KeyedTable(spark, path, schema, ["stream", "batch_no", "partition_no"])


def get_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the wide-column table of trend alerts, with a struct of strings per column family."""
    families_ddl = ", ".join(
        f"{family} STRUCT<{', '.join(f'{name}: STRING' for name in qualifiers)}>"
        for family, qualifiers in ALERT_COLUMN_FAMILIES.items()
    )
    return KeyedTable(spark, path, f"row_key STRING, {families_ddl}", ["row_key"])

"""Migrate the document store's schema transparently to readers and ingestion jobs.

Both access the store through an alias, which is switched only after the table is copied and the
copy is validated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folioflow.concurrency import run_concurrently
from folioflow.sources.document_schema import CATCH_ALL_FIELD
from folioflow.sources.stores import (
    get_catch_all_store,
    document_store,
    set_alias,
    resolve_alias,
)


class MigrationError(RuntimeError):
    """Raised when a precondition fails or the copy is incomplete. The alias is unchanged."""


def create_table_if_absent(
    documents: DataFrame, table_dir: str, alias_dir: str
) -> None:
    """Create the first table and its alias, unless the alias exists already."""
    spark = documents.sparkSession
    if resolve_alias(spark, alias_dir) == alias_dir:
        table = document_store(spark, table_dir)
        if not table.versions.current():
            table.replace(documents)
        set_alias(spark, alias_dir, table_dir)


def migrate(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    alias_dir: str,
    drop_old: bool = False,
    convert: Callable[[DataFrame], DataFrame] = lambda documents: documents,
) -> int:
    """Copy the old table to one with a catch-all field, switch the alias and return the row count.

    `convert` is applied to the documents during the copy. A concurrent write to the old table fails
    the migration. `drop_old` retires the old table, marking its files as superseded without
    deleting them.
    """
    old_table = document_store(spark, old_dir)
    new_table = get_catch_all_store(spark, new_dir)
    if not (copied_versions := old_table.versions.current()):
        raise MigrationError(f"The table {old_dir} does not exist.")
    if new_table.versions.current():
        raise MigrationError(f"The table {new_dir} exists already.")
    new_table.replace(convert(old_table.read()), label=CATCH_ALL_FIELD)
    expected_count, copied_count = run_concurrently(
        spark, old_table.read().count, new_table.read().count
    )
    if copied_count != expected_count:
        raise MigrationError(
            f"{new_dir} has {copied_count} rows, but {old_dir} has {expected_count}."
        )
    if old_table.versions.current() != copied_versions:
        raise MigrationError(
            f"{old_dir} changed while it was copied; pause the ingest first."
        )
    set_alias(spark, alias_dir, new_dir)
    if drop_old:
        old_table.versions.retire()
    return copied_count

"""Upserts on plain Parquet, which does not support MERGE."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from folioflow.operators.frames import build_pushdown_filter
from folioflow.operators.ranking import first_per_key
from folioflow.sources.versions import (
    COMPACTION_INTERVAL,
    Version,
    VersionedFolder,
    version_number_expr,
)
from folioflow.sources.workspace import materialize


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus deltas.

    An upsert writes only the incoming rows, and a read returns the latest row per key, ranked by
    the `newest_by` column if given and then by write order. Upserts are therefore idempotent, so
    streaming micro-batches can be replayed safely. The table reads as empty until the first write
    creates it.

    A row matching the SQL predicate `deleted_when` is a tombstone for its key. `derive` adds
    computed columns to all incoming rows. A `clustered` table is sorted by key for `read_matching`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: str | None = None,
        deleted_when: str = "false",
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        clustered: bool = False,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._newest_by = newest_by
        self._deleted_when = deleted_when
        self._derive = derive
        self._clustered = clustered
        self._compact_every = compact_every
        self.versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the current state of the table. Later writes do not affect the result.

        Only the deltas are deduplicated. The snapshot is anti-joined against their keys, so it is
        not shuffled as long as those keys are few enough to broadcast.
        """
        versions = self.versions.current()
        if not versions:
            return self._spark.range(0).select().to(self._schema)
        df = self._scan(versions[0])
        if deltas := versions[1:]:
            df = self._overlaid(df, self._newest_rows(deltas))
        return df.where(f"NOT ({self._deleted_when})")

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose first key is in `df`, using predicate pushdown."""
        return self.read().where(build_pushdown_filter(df, self._keys[0]))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self._write(self._derive(df), label=label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, which must have unique keys, and compact accumulated deltas if needed."""
        versions = self.versions.current()
        is_empty = len(versions) == 1 and self._scan(*versions).isEmpty()
        self._write(self._derive(df), [] if is_empty else versions, label)
        to_keep, to_compact = self.versions.due_for_merge(self._compact_every)
        if to_compact:
            compacted_df = self._newest_rows(to_compact) if to_keep else self.read()
            self._write(
                (
                    compacted_df.repartitionByRange(*self._keys)
                    if self._clustered
                    else compacted_df
                ),
                to_keep,
            )

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet. Keys must be non-null."""
        if self.versions.current():
            df = materialize(df)
            if df.isEmpty():
                return
            df = df.join(self.read_matching(df), self._keys, "left_anti")
        self.upsert(df)

    def _scan(self, *versions: Version) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )

    def _write(
        self,
        df: DataFrame,
        base_versions: Sequence[Version] = (),
        label: str | None = None,
    ) -> None:
        df = df.to(self._schema)
        with self.versions.new_version(base_versions, label) as path:
            (
                df.sortWithinPartitions(self._keys) if self._clustered else df
            ).write.parquet(path)

    def _newest_rows(self, deltas: list[Version]) -> DataFrame:
        df = self._scan(*deltas)
        if len(deltas) == 1:
            return df
        order_by = [desc(name) for name in (self._newest_by, "_version") if name]
        versioned_df = df.withColumn("_version", version_number_expr())
        return first_per_key(versioned_df, self._keys, order_by).drop("_version")

    def _overlaid(self, snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        old_df = snapshot_df.alias("old")
        new_df = updates_df.alias("new")
        keys_match = expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in self._keys)
        )
        if not self._newest_by:
            return old_df.join(new_df, keys_match, "left_anti").unionByName(new_df)
        # Wrap the values in structs so that null compares as the lowest value.
        is_stale = expr(
            f"struct(new.{self._newest_by}) < struct(old.{self._newest_by})"
        )
        unchanged_df = old_df.join(new_df, keys_match & ~is_stale, "left_anti")
        newer_in_snapshot_df = old_df.join(new_df, keys_match & is_stale, "left_semi")
        return unchanged_df.unionByName(
            new_df.join(newer_in_snapshot_df, keys_match, "left_anti")
        )

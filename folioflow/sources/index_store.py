"""On-disk search index with incremental updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit
from pyspark.sql.types import StructType

from folioflow.concurrency import run_concurrently
from folioflow.operators.frames import build_pushdown_filter, get_shuffle_partitions
from folioflow.operators.search.analysis import (
    SEARCHABLE_FIELDS,
    TEXT_COLUMNS,
    analyze_fields,
)
from folioflow.operators.search.index import (
    SearchIndex,
    compute_field_statistics,
    build_postings,
)
from folioflow.sources.rules import TextRules
from folioflow.sources.versions import (
    COMPACTION_INTERVAL,
    Version,
    VersionedFolder,
    version_number_expr,
)
from folioflow.sources.workspace import materialize, materialization_scope

_TABLE_SCHEMAS = {
    "fields": (
        "id STRING, message_id BIGINT, field STRING, terms ARRAY<STRING>, field_length BIGINT"
    ),
    "postings": "field STRING, id STRING, field_length BIGINT, term STRING, positions ARRAY<INT>",
    "field_stats": "field STRING, field_docs BIGINT, total_length BIGINT",
}

# A page is Parquet's smallest read unit, and most terms span far less than the default 20,000 rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class IndexStore:
    """A search index stored as three versioned Parquet tables that are committed atomically.

    `fields` holds the analyzed documents and `postings` the inverted index. A snapshot contains all
    documents; a delta contains those added, replaced or deleted, and supersedes their rows in
    earlier versions. `field_stats` always describes the whole index.

    `postings` is range-partitioned by term and `fields` by id, so a search reads only the ranges
    covering its terms, and an update only those covering its documents.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self._spark = spark
        self._path = path
        self._compact_every = compact_every
        self.versions = VersionedFolder(spark, path)

    def read(self) -> SearchIndex:
        """Return the current state of the index."""
        versions = self._current()
        field_stats = self._scan(versions[-1].path, "field_stats")
        return SearchIndex(self._live(versions, "postings"), field_stats)

    def rebuild(self, documents: DataFrame, rules: TextRules) -> None:
        """Rebuild the whole index from `documents`. The `message_id` column is optional."""
        if "message_id" not in documents.columns:
            documents = documents.withColumn("message_id", lit(None).cast("bigint"))
        # An explicit partition count stops AQE from coalescing small but expensive partitions.
        partitioned_df = documents.repartitionByRange(
            get_shuffle_partitions(documents), "id"
        )
        self._write(
            analyze_fields(
                partitioned_df.sortWithinPartitions("id"), rules, "message_id"
            )
        )

    @materialization_scope()
    def update(self, documents: DataFrame, rules: TextRules) -> None:
        """Upsert documents that are new or have a higher `message_id` than the indexed one.

        The rest are skipped before text analysis, so replaying a batch is idempotent. Documents
        with no searchable field are also skipped.
        """
        searchable_df = documents.where(coalesce(*SEARCHABLE_FIELDS).isNotNull())
        incoming_df = materialize(
            searchable_df.select("id", "message_id", *TEXT_COLUMNS)
        )
        indexed_df = materialize(self.fields_of(incoming_df))
        updates_df = incoming_df.join(
            indexed_df.selectExpr(
                "id AS indexed_id", "message_id AS indexed_message_id"
            ),
            expr("id = indexed_id AND message_id <= indexed_message_id"),
            "left_anti",
        )
        fields = analyze_fields(updates_df.orderBy("id"), rules, "message_id")
        self._change(fields, retired=indexed_df.join(updates_df, "id", "left_semi"))

    @materialization_scope()
    def delete(self, id_predicate: Column) -> None:
        """Delete the documents whose `id` matches the predicate."""
        indexed_df = self._live(self._current(), "fields").drop("terms")
        deleted_df = materialize(indexed_df.where(id_predicate & isnotnull("field")))
        # A row with only an id is a tombstone: it removes the document without replacing it.
        tombstones = (
            deleted_df.select("id")
            .distinct()
            .to(StructType.fromDDL(_TABLE_SCHEMAS["fields"]))
        )
        self._change(tombstones.orderBy("id"), deleted_df, has_terms=False)

    def fields_of(self, documents: DataFrame) -> DataFrame:
        """Return the indexed fields for the ids in `documents`, without the `terms` column."""
        candidates_df = self._live(self._current(), "fields").where(
            build_pushdown_filter(documents, "id")
        )
        return candidates_df.drop("terms").join(documents, "id", "left_semi")

    def _change(
        self, fields: DataFrame, retired: DataFrame, has_terms: bool = True
    ) -> None:
        versions = self._current()
        negated_stats = compute_field_statistics(retired).selectExpr(
            "field", "-field_docs AS field_docs", "-total_length AS total_length"
        )
        remaining_stats = self._scan(versions[-1].path, "field_stats").unionByName(
            negated_stats
        )
        self._write(
            fields,
            versions,
            lambda df: remaining_stats.unionByName(compute_field_statistics(df)),
            has_terms,
        )
        to_keep, to_compact = self.versions.due_for_merge(self._compact_every)
        if to_compact:
            compacted_df = self._live(to_compact, "fields").where(
                isnotnull("field") | lit(bool(to_keep))
            )
            field_stats = self._scan(to_compact[-1].path, "field_stats")
            self._write(compacted_df.orderBy("id"), to_keep, lambda _: field_stats)

    def _current(self) -> list[Version]:
        versions = self.versions.current()
        if not versions:
            raise FileNotFoundError(f"No search index has been built at {self._path}.")
        return versions

    def _scan(self, version_dir: str, table: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{version_dir}/{table}"
        )

    def _stacked(self, versions: list[Version], table: str) -> DataFrame:
        paths = (f"{version.path}/{table}" for version in versions)
        df = self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)
        return df.withColumn("version", version_number_expr(depth=2))

    def _live(self, versions: list[Version], table: str) -> DataFrame:
        df = self._stacked(versions, table)
        if deltas := versions[1:]:
            latest_versions_df = (
                self._stacked(deltas, "fields")
                .groupBy(col("id").alias("changed_id"))
                .agg(F.max("version").alias("latest"))
            )
            df = df.join(
                latest_versions_df,
                expr("id = changed_id AND version < latest"),
                "left_anti",
            )
        return df.drop("version")

    def _write(
        self,
        fields: DataFrame,
        base_versions: Sequence[Version] = (),
        compute_stats: Callable[[DataFrame], DataFrame] = compute_field_statistics,
        has_terms: bool = True,
    ) -> None:
        """Write a new index version from `fields`, which must be sorted by id.

        `compute_stats` receives the written fields and returns rows that sum to the index totals.
        If `has_terms` is false, `fields` contains only tombstones and is not read back.
        """
        with self.versions.new_version(base_versions) as version_dir:
            fields.write.parquet(f"{version_dir}/fields")
            written_df = self._scan(version_dir, "fields").where(lit(has_terms))
            # Include id in the sort key to avoid skew: even a term in every document spans tasks.
            postings = build_postings(written_df).orderBy("term", "id")
            sum_exprs = (
                F.sum(name).alias(name) for name in ("field_docs", "total_length")
            )
            field_stats = (
                compute_stats(written_df)
                .groupBy("field")
                .agg(*sum_exprs)
                .where("field_docs > 0")
            )
            run_concurrently(
                self._spark,
                lambda: postings.write.options(**_SMALL_PAGE_OPTIONS).parquet(
                    f"{version_dir}/postings"
                ),
                lambda: field_stats.write.parquet(f"{version_dir}/field_stats"),
            )

"""Tests for keyed tables, the index store, file formats and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from folioflow.concurrency import run_concurrently, stage
from folioflow.sources.index_store import IndexStore
from folioflow.sources.keyed_table import KeyedTable
from folioflow.sources.messages import (
    MESSAGE_SCHEMA,
    from_kafka_records,
    to_kafka_records,
)
from folioflow.sources.rules import TextRules
from folioflow.sources.versions import COMPACTION_INTERVAL, VersionedFolder
from folioflow.sources.workspace import (
    materialize,
    get_checkpoint_dir,
    materialization_scope,
)
from tests.support.build import document, create_df
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "key STRING, version INT, value STRING"


def test_upsert_keeps_latest_write_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    assert table.read().isEmpty()
    expected = {}
    for batch_index, keys in enumerate([["a", None], ["b"], ["a", "b"], [None], ["c"]]):
        updates = {key: (key, None, str(batch_index)) for key in keys}
        table.upsert(create_df(SCHEMA, updates.values()))
        expected |= updates
        assert_same_rows(collect_rows(table.read()), expected.values())
    assert len(table.versions.current()) == 2
    assert len(table.versions.superseded()) == 4


def test_small_deltas_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    schema = "id BIGINT, gone BOOLEAN"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], deleted_when="gone", compact_every=2
    )
    table.upsert(spark.range(100_000).withColumn("gone", lit(False)))
    (snapshot,) = table.versions.current()
    for change in [(1, True), (2, True), (1, False), (3, True)]:
        table.upsert(create_df(schema, [change]))
        assert table.versions.current()[:-1] == [snapshot]
    assert sorted(collect_rows(table.read().where("id < 5").select("id"))) == [
        (0,),
        (1,),
        (4,),
    ]
    table.upsert(spark.range(50_000).withColumn("gone", lit(True)))
    (new_snapshot,) = table.versions.current()
    assert spark.read.parquet(new_snapshot.path).count() == 50_000


def test_many_small_writes_keep_version_count_bounded_without_directory_listing(
    spark, tmp_path
):
    def write_version(base_versions, size_bytes):
        with VersionedFolder(spark, str(tmp_path)).new_version(base_versions) as path:
            Path(path).write_bytes(bytes(size_bytes))
        return size_bytes

    folder = VersionedFolder(spark, str(tmp_path))
    rewritten_bytes = 0
    with patch("folioflow.sources.versions.child_names", side_effect=AssertionError):
        write_version([], 100_000)
        for _ in range(200):
            with folder.new_version(folder.current()) as path:
                Path(path).write_bytes(b"x")
            retained, to_compact = folder.due_for_merge()
            assert len(retained) + bool(to_compact) <= COMPACTION_INTERVAL
            if to_compact:
                rewritten_bytes += write_version(
                    retained, sum(version.size_bytes for version in to_compact)
                )
    assert sum(version.size_bytes for version in folder.current()) == 100_200
    assert rewritten_bytes < 4 * 200


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by="version")
    snapshot = [("a", 5, "kept"), ("b", None, "x"), ("c", 1, "x"), ("d", 1, "kept")]
    table.replace(create_df(SCHEMA, snapshot))
    table.upsert(create_df(SCHEMA, [("a", 4, "x"), ("b", 9, "kept"), ("d", None, "x")]))
    table.upsert(create_df(SCHEMA, [("b", 2, "x"), ("c", 1, "kept")]))
    assert_same_rows(
        collect_rows(table.read().drop("version")), [(key, "kept") for key in "abcd"]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_df(SCHEMA, [("a", 1, "old")]))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("string"))
        )
    assert collect_rows(table.read()) == [("a", 1, "old")]
    table.insert_new(create_df(SCHEMA, [("a", 2, "again"), ("b", 2, "new")]))
    assert_same_rows(collect_rows(table.read()), [("a", 1, "old"), ("b", 2, "new")])


@pytest.mark.parametrize("share", [0, 100], ids=["whole merges", "merged changes"])
def test_incremental_index_updates_match_full_rebuild(spark, tmp_path, share):
    def create_documents_df(message_id, **texts):
        rows = [document(doc_id, enunciado=text) for doc_id, text in texts.items()]
        return create_df("questions", rows).withColumn(
            "message_id", lit(message_id).cast("bigint")
        )

    rules = TextRules(search_stop_words=("de",))
    rebuilt_index = IndexStore(spark, str(tmp_path / "fresh"))
    rebuilt_index.rebuild(
        create_documents_df(0, a="de", b="rede rede", c="dados"), rules
    )
    updated_index = IndexStore(spark, str(tmp_path / "updated"), compact_every=2)
    updated_index.rebuild(
        create_documents_df(1, a="banco de dados", b="antigo", c="velho", d="apagado"),
        rules,
    )
    with patch("folioflow.sources.versions.COMPACT_FROM_SHARE", share):
        updated_index.update(
            create_documents_df(5, a="de", b="rede rede", c="novo"), rules
        )
        updated_index.delete(col("id") >= "c")
        for _ in range(2):
            updated_index.update(create_documents_df(3, b="atrasado", c="dados"), rules)
    assert len(updated_index.versions.current()) <= 2
    assert_same_rows(
        collect_rows(updated_index.read().postings),
        collect_rows(rebuilt_index.read().postings),
    )
    assert_same_rows(
        collect_rows(updated_index.read().field_stats), [("enunciado", 2, 3)]
    )


def test_index_update_handles_edge_case_rows_and_keeps_files_sorted(spark, tmp_path):
    def create_documents_df(*rows):
        documents = [
            document(doc_id, numero=message_id, enunciado=text)
            for doc_id, message_id, text in rows
        ]
        return create_df("questions", documents).withColumn(
            "message_id", col("numero").cast("bigint")
        )

    store = IndexStore(spark, str(tmp_path))
    rules = TextRules()
    store.rebuild(
        create_documents_df(("c", 5, "velho"), ("b", 1, "velho"), ("a", 1, "velho")),
        rules,
    )
    store.update(create_documents_df(), rules)
    duplicates = [
        ("d", 1, "eco"),
        ("d", 1, "eco"),
        ("c", 4, "atrasado"),
        ("c", 6, "novo"),
    ]
    store.update(
        create_documents_df(
            *duplicates, ("b", 2, ""), ("a", 2, None), (None, None, "solto")
        ),
        rules,
    )
    index = store.read()
    expected = [
        ("a", "velho"),
        ("c", "novo"),
        ("d", "eco"),
        ("d", "eco"),
        (None, "solto"),
    ]
    assert_same_rows(collect_rows(index.postings.select("id", "term")), expected)
    assert collect_rows(index.field_stats) == [("enunciado", 5, 5)]
    ids_per_file = [
        pq.read_table(file)["id"].drop_null()
        for file in tmp_path.glob("*/fields/part-*")
    ]
    assert ids_per_file and all(ids.equals(ids.sort()) for ids in ids_per_file)


def test_messages_round_trip_through_kafka_records(spark):
    message_row = (1, "dead_letters", 2, "chave", "{ação", "json_malformado", None)
    records_df = to_kafka_records(create_df(MESSAGE_SCHEMA, [message_row]))
    assert collect_rows(records_df.select("headers.key")) == [(["motivo"],)]
    consumed_df = records_df.withColumns(
        {"value": col("value").cast("binary"), "offset": lit(0)}
    )
    assert collect_rows(from_kafka_records(consumed_df)) == [
        (2, "dead_letters", 2, 0, "chave", "{ação")
    ]


def test_materialization_scope_cleans_up_only_its_own_outputs(spark):
    def get_output_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_output_dir(materialize(spark.range(3)))
    with materialization_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_output_dir(materialize(spark.range(3)))
        )
        assert scoped_dir.exists()
    assert scoped_dir.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_stage_is_computed_once_across_threads(spark):
    class Job:
        @stage
        def numbers(self):
            return materialize(spark.range(3))

    job = Job()
    first_df, *other_dfs = run_concurrently(spark, *[lambda: job.numbers] * 4)
    assert all(df is first_df for df in other_dfs)

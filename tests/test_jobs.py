"""Tests for batch job guarantees: idempotency, error handling and output files.

The corrupt files and malformed lines are synthetic.
"""

import csv
import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from folioflow.jobs.alerts import import_alerts
from folioflow.jobs.labelling import backfill_competences
from folioflow.jobs.manifest import write_manifest
from folioflow.jobs.migration import MigrationError, migrate, create_table_if_absent
from folioflow.jobs.publishing import publish_files, publish_lines
from folioflow.jobs.store import load_documents, merge_messages, delete_by_id_prefix
from folioflow.jobs.warehouse import LOGISTICS_FACTS, PRODUCT_FACTS, load_warehouse
from folioflow.operators.shop.alerts import rows_to_alerts
from folioflow.sources.filesystem import child_names, rename
from folioflow.sources.messages import read_messages
from folioflow.sources.rules import TextRules
from folioflow.sources.stores import get_alert_table, document_store, resolve_alias
from folioflow.sources.versions import get_current_output_path
from folioflow.sources.workspace import get_checkpoint_dir, generate_unique_name
from tests.support.build import document, create_df, message
from tests.support.compare import assert_same_rows, collect_rows


def read_output_lines(spark, output_dir, name):
    folder = Path(get_current_output_path(spark, str(output_dir), name))
    return "".join(
        file.read_text() for file in sorted(folder.glob("part-*"))
    ).splitlines()


def test_warehouse_load_overwrites_with_single_arrival_date(spark, tmp_path):
    def load(day):
        as_of = day and date(2026, 3, day)
        loaded_date = load_warehouse(
            spark, str(archive), database, as_of, str(tmp_path / "my tables")
        )
        products = spark.table(f"{database}.{PRODUCT_FACTS}").select("product_id")
        orders = spark.table(f"{database}.{LOGISTICS_FACTS}").select(
            "total_order_value"
        )
        return loaded_date.day, collect_rows(products), collect_rows(orders)

    archive = tmp_path / "archive"
    database = generate_unique_name("shop")
    for day in (1, 2, 5):
        partition_dir = archive / f"arrival_date=2026-03-0{day}"
        partition_dir.mkdir(parents=True)
        event = {"event_id": "e", "action": "checkout", "product_id": day, "price": day}
        (partition_dir / "events.txt").write_text(
            f'{json.dumps(event)}\n{{"product_id": 9}}\nnoise\n'
        )
        (partition_dir / "damaged.txt.gz").write_text("not gzip")
    assert load(2) == (1, [(1,)], [(1.0,)])
    assert load(3) == (2, [(2,)], [(2.0,)])
    spark.sql(f"DROP TABLE {database}.{PRODUCT_FACTS}")
    assert load(None) == (5, [(5,)], [(5.0,)])
    assert (tmp_path / "my tables" / PRODUCT_FACTS).is_dir()
    with pytest.raises(LookupError):
        load(4)


def test_migration_switches_alias_only_to_complete_copy(spark, tmp_path):
    def simulate_concurrent_write(documents):
        merge_messages(create_df("question_feed", [message(1, document("a"))]), alias)
        return documents

    names = ("live", "v1", "lossy", "outdated", "v2")
    alias, v1_path, lossy_path, stale_path, v2_path = (
        str(tmp_path / name) for name in names
    )
    create_table_if_absent(
        create_df("questions", [document("a"), document("b")]), v1_path, alias
    )
    create_table_if_absent(create_df("questions", []), v1_path, alias)
    with pytest.raises(MigrationError, match="does not exist"):
        migrate(spark, v2_path, lossy_path, alias)
    with pytest.raises(MigrationError, match="exists already"):
        migrate(spark, v1_path, v1_path, alias)
    with pytest.raises(MigrationError, match="has 1 rows"):
        migrate(
            spark,
            v1_path,
            lossy_path,
            alias,
            drop_old=True,
            convert=lambda df: df.limit(1),
        )
    with pytest.raises(MigrationError, match="changed while"):
        migrate(spark, v1_path, stale_path, alias, convert=simulate_concurrent_write)
    assert resolve_alias(spark, alias).endswith(v1_path)
    assert migrate(spark, v1_path, v2_path, alias, drop_old=True) == 2
    assert "texto_completo" in document_store(spark, alias).read().columns
    assert not document_store(spark, v1_path).versions.current()


def lines(*payloads):
    return create_df("line_no BIGINT, payload STRING", enumerate(payloads, 1))


def test_publish_assigns_increasing_ids_without_reading_earlier_messages(
    spark, tmp_path
):
    folders = (str(tmp_path / "messages"), str(tmp_path / "dead"))
    old, new = (json.dumps(document("a", enunciado=text)) for text in ("old", "new"))
    assert publish_lines(lines(" {cut", "", old), lines(), *folders) == (1, 1)
    corrupt_file = tmp_path / "messages" / "unreadable.parquet"
    corrupt_file.write_text("not Parquet")
    assert publish_lines(lines(new), lines(), *folders) == (1, 0)
    corrupt_file.unlink()
    published = read_messages(spark, *folders).select(
        "message_id", "msg_key", "payload"
    )
    assert sorted(collect_rows(published)) == [
        (1, "linha-1", " {cut"),
        (3, "a", old),
        (4, "a", new),
    ]


def test_publish_retry_does_not_duplicate_messages(spark, tmp_path):
    def crash_before_dead_letters(spark, path, new_path):
        if "/dead/" in path:
            raise OSError("crash")
        rename(spark, path, new_path)

    (tmp_path / "documents").write_text(f"{json.dumps(document('a'))}\n{{cut\n")
    (tmp_path / "rejects").write_text('{"motivo": "sem id"}\n')
    folders = (str(tmp_path / "messages"), str(tmp_path / "dead"))
    failing_rename = patch(
        "folioflow.sources.messages.rename", crash_before_dead_letters
    )
    with failing_rename, pytest.raises(OSError, match="crash"):
        publish_files(spark, str(tmp_path), *folders)
    assert publish_files(spark, str(tmp_path), *folders) == (1, 2)
    published = read_messages(spark, *folders).select("message_id", "msg_key")
    assert sorted(collect_rows(published)) == [(1, "a"), (2, "linha-2"), (3, "linha-1")]


def test_job_cleans_up_checkpoints(spark, tmp_path):
    checkpoints_before = child_names(spark, get_checkpoint_dir(spark))
    publish_lines(
        lines("{cut"), lines(), str(tmp_path / "messages"), str(tmp_path / "dead")
    )
    assert child_names(spark, get_checkpoint_dir(spark)) == checkpoints_before


def test_merge_replaces_whole_documents_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path)
    load_documents(
        create_df("questions", [document(name, grau="Tecnólogo") for name in "ab"]),
        store,
    )
    feed = create_df(
        "question_feed", [message(1, document("a")), message(2, document("b", ano="x"))]
    )
    for _ in range(2):
        merge_messages(feed, store)
        stored = document_store(spark, store).read().select("id", "grau")
        assert_same_rows(collect_rows(stored), [("a", None), ("b", "Tecnólogo")])


def test_delete_by_id_prefix_matches_literally(spark, tmp_path):
    questions = create_df("questions", map(document, ["a.%1", "ab%1", "A.%1", "a.b"]))
    load_documents(questions, str(tmp_path))
    for prefixes in ([], ["a.%"]):
        delete_by_id_prefix(spark, str(tmp_path), prefixes)
    remaining = document_store(spark, str(tmp_path)).read().select("id")
    assert sorted(collect_rows(remaining)) == [("A.%1",), ("a.b",), ("ab%1",)]


@pytest.mark.parametrize(("samples", "label"), [(9, None), (10, ["C1. Água"])])
def test_backfill_requires_ten_samples_and_is_idempotent(
    spark, tmp_path, samples, label
):
    topics = [("C0. Arte", "pintura museu"), ("C1. Água", "chuva represa")]
    labelled = [
        document(
            f"s{n}",
            ano=2025,
            componente="FG",
            competencias=[code],
            enunciado=f"{n} {text}",
        )
        for n, (code, text) in zip(range(samples), topics * 5)
    ]
    target = document("target", componente="FG", enunciado="A represa encheu.")
    store = str(tmp_path / "store")
    load_documents(create_df("questions", [*labelled, target]), store)
    for inferred in ({"2021": 1} if label else {}, {}):
        report = backfill_competences(spark, store, str(tmp_path), TextRules()).first()
        assert (report.samples, report.accuracy, report.inferred_per_year) == (
            samples,
            1,
            inferred,
        )
        stored = document_store(spark, store).read().where("id = 'target'")
        assert collect_rows(stored.select("competencias")) == [(label,)]
    assert len(document_store(spark, store).versions.current()) == (2 if label else 1)


def test_manifest_is_sorted_and_replaces_previous_version(spark, tmp_path):
    unrelated_file = tmp_path / "manifest" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    for names in (["old"], ["2021_z", "2019_z", "2021_gab", "2021_ç", "2021_a"]):
        html = "".join(f"<a href='/{name}.pdf'></a>" for name in names)
        write_manifest(
            create_df("listing_pages", [(1, 2020, "url", html)]), str(tmp_path)
        )
    filenames = [
        json.loads(line)["arquivo"]
        for line in read_output_lines(spark, tmp_path, "manifest")
    ]
    assert filenames == [
        "2019_z.pdf",
        "2021_gab.pdf",
        "2021_a.pdf",
        "2021_z.pdf",
        "2021_ç.pdf",
    ]
    assert unrelated_file.exists()


def test_import_alerts_skips_invalid_lines_and_upserts_by_key(spark, tmp_path):
    def make_alert(key, count):
        window = {
            "window_start": "2026-03-01 00:00:00",
            "window_end": "2026-03-01 00:05:00",
        }
        fields = {
            "row_key": key,
            "product_id": "7",
            "click_count": count,
            "alert_trend": False,
        }
        return json.dumps(fields | window)

    batches = [
        [make_alert("a", 1), make_alert("b", 1)],
        [make_alert("a", 2), make_alert("a", 3), make_alert("a", None), "{"],
    ]
    for batch_id, lines in enumerate(batches):
        (tmp_path / f"{batch_id}.jsonl").write_text("\n".join(lines))
        import_alerts(
            spark, str(tmp_path / f"{batch_id}.jsonl"), str(tmp_path / "alerts")
        )
    stored = rows_to_alerts(get_alert_table(spark, str(tmp_path / "alerts")).read())
    assert sorted(collect_rows(stored.select("row_key", "click_count"))) == [
        ("a", 3),
        ("b", 1),
    ]

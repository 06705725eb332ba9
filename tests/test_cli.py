"""End-to-end CLI tests for the shop and exam pipelines."""

import json
import shlex

import pytest

from folioflow.cli import main
from folioflow.sources.index_store import IndexStore
from folioflow.sources.stores import get_alert_table, document_store
from folioflow.sources.tables import read_table
from folioflow.sources.versions import VersionedFolder
from folioflow.sources.workspace import generate_unique_name
from folioflow.streaming.shop import get_funnel_table
from tests.awkward import write_edge_case_tables
from tests.models import extraction
from tests.support.build import at
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed="commands")


@pytest.fixture
def run(tables, tmp_path, capsys):
    """Run a CLI command and return its stdout. DATA expands to the input folder, ~ to tmp_path."""

    def run_command(command):
        args = shlex.split(command)
        main(
            [
                arg.replace("DATA", tables.folder).replace("~", str(tmp_path))
                for arg in args
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_shop_pipeline_builds_facts_and_alerts_from_logs(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    events = [
        {
            "event_id": "e",
            "timestamp": at(second).isoformat(),
            "action": "click",
            "product_id": 7,
        }
        for second in (1, 2, 100)
    ]
    (tmp_path / "inbox" / "shop.log").write_text("\n".join(map(json.dumps, events)))
    database = generate_unique_name("shop")
    alerts = get_alert_table(spark, f"{tmp_path}/alerts")
    run("land --inbox ~/inbox --archive ~/archive --feed ~/feed --progress ~/p1")
    run(f"load-warehouse --archive ~/archive --database {database} --location ~/tables")
    assert spark.table(f"{database}.fact_product_performance").first().total_clicks == 3
    run("watch-funnel --feed ~/feed --funnel ~/funnel --progress ~/p2")
    assert (
        get_funnel_table(spark, f"{tmp_path}/funnel").read().first().total_clicks == 3
    )
    run("watch-trends --feed ~/feed --alerts ~/alerts --progress ~/p3 --threshold 2")
    assert collect_rows(alerts.read().select("cf_alerts.is_trend")) == [("True",)]
    run("refresh-alerts --data DATA --alerts ~/alerts --since 2026-03-01")
    assert alerts.read().count() > 1


def test_exam_pipeline_makes_extracted_questions_searchable(
    spark, run, tables, tmp_path
):
    expected = sorted(row[:1] for row in extraction.extract_exam_corpus(tables))
    reject_count = len(list(extraction.union_rejects(tables)))
    run("extract --data DATA --output ~/out")
    report = run(
        "publish --extraction ~/out --messages ~/messages --dead-letters ~/rejected"
    )
    assert report == f"Published {len(expected)}, dead-lettered {reject_count}.\n"
    run("create-alias --table ~/first --alias ~/store")
    run(
        "ingest --messages ~/messages --store ~/store --dead-letters ~/dead --progress ~/p"
        " --metrics ~/metrics --batch-size 5"
    )
    assert (
        run("report-ingest --metrics ~/metrics")
        .split()[1]
        .startswith(f",{len(expected)},0,")
    )
    run("migrate --old ~/first --new ~/second --alias ~/store --drop-old")
    stored = document_store(spark, f"{tmp_path}/store").read()
    assert sorted(collect_rows(stored.select("id"))) == expected
    run("build-index --data DATA --store ~/store --index ~/index")
    run("search --data DATA --store ~/store --index ~/index --output ~/out")
    totals = spark.read.json(
        run("current --output ~/out --name answers").strip() + "/totals"
    )
    assert collect_rows(totals.selectExpr("count(*)", "max(total)")) == [
        (80, len(expected))
    ]


def test_store_maintenance_commands(spark, run, tmp_path):
    run("load-store --data DATA --store ~/store --index ~/index")
    run("purge --store ~/store --prefixes bvz BVZ --index ~/index")
    assert (
        IndexStore(spark, f"{tmp_path}/index")
        .read()
        .postings.where("id ILIKE 'bvz%'")
        .isEmpty()
    )
    run("unify-names --store ~/store")
    stored = document_store(spark, f"{tmp_path}/store").read()
    assert stored.where("id ILIKE 'bvz%'").isEmpty()
    assert (
        stored.where("id LIKE '%-medicina-%'").select("curso").distinct().count() == 1
    )
    assert len(run("superseded --folder ~/store").splitlines()) == 2


def test_list_files_builds_exam_files_table_from_downloads(spark, run, tmp_path):
    folder = tmp_path / "my downloads" / "2021" / "prova"
    folder.mkdir(parents=True)
    (folder / "letras 100%.pdf").write_text("12345")
    run("list-files --downloads '~/my downloads/' --data ~/tables")
    exam_files = read_table(spark, f"{tmp_path}/tables", "exam_files").drop("file_id")
    assert collect_rows(exam_files) == [("2021/prova/letras 100%.pdf", 5)]


@pytest.mark.parametrize(
    ("name", "parameters", "holds_for_every_row"),
    [
        (
            "pending_files",
            {"year": 2021, "kinds": ["prova"]},
            "target_path LIKE '2021/prova/%'",
        ),
        ("manifest_size", {"year": 2019}, "coalesce(ano, 2019) = 2019"),
        ("compare_runs", {"runs": [4]}, "run_4 IS NOT NULL"),
        (
            "daily_warehouse_load",
            {"as_of": "2026-02-26"},
            "load_date = DATE '2026-02-26'",
        ),
    ],
)
def test_query_command_applies_parameters(
    spark, run, name, parameters, holds_for_every_row
):
    run(
        f"query --name {name} --data DATA --output ~ --parameters '{json.dumps(parameters)}'"
    )
    result = spark.read.parquet(run(f"current --output ~ --name {name}").strip())
    assert collect_rows(result.selectExpr(holds_for_every_row).distinct()) == [(True,)]


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="No output named extraction"):
        run("publish --extraction ~/out --messages ~/messages --dead-letters ~/dead")
    with pytest.raises(SystemExit, match="no document store"):
        run("build-index --data DATA --store ~/store --index ~/index")


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("build-manifest --output ~", "manifest"),
        ("query --name training_set --output ~", "training_set"),
        ("merge --store ~/store --dead-letters ~/dead", "dead"),
        ("export-corpus --output ~", "corpus"),
        ("export-carts --output ~", "cart_exports"),
        ("report-volume --output ~", "volume"),
        ("report-lag --output ~", "consumer_lag"),
        ("report-load-tests --output ~", "load_tests"),
        ("watch-carts --carts ~/carts --progress ~/p", "carts"),
        ("watch-cache --rates ~/rates --progress ~/p", "rates/counts"),
    ],
)
def test_command_commits_output(spark, run, tmp_path, command, written):
    run(f"{command} --data DATA")
    assert VersionedFolder(spark, f"{tmp_path}/{written}").current()

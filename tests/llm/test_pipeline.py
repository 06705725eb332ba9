"""Tests for the pipeline on synthetic data with one defect per stage, and for empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from folioflow.discovery import get_public_functions
from folioflow.llm import queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("vocabulary")


def test_applies_every_stage_and_reuses_output_on_rerun(
    spark, tmp_path, tiktoken_ids, capsys
):
    clean_texts = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(300)}
    benchmark_item = generate_text("item", 30)
    banner = "Subscribe to our newsletter\n"
    texts = {
        doc_id: banner * (doc_id % 3 == 0) + text
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        -1: "too short",
        -2: generate_text("junk").replace(" ", "$$$ "),
        -3: f"{generate_text('leak')} {benchmark_item}",
        300: clean_texts[0],
        301: banner + clean_texts[1].replace("\n", " "),
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "site", len(text)) for doc_id, text in texts.items()
        ],
        labels=[*((doc_id, 1) for doc_id in clean_texts), (-2, 0)],
        benchmark=[(1, benchmark_item)],
    )
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").select(
        "doc_id", "ids"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(doc_id, tiktoken_ids(text)) for doc_id, text in clean_texts.items()],
    )
    corpus_pipeline.main(["--data", data_dir, "--output", f"{tmp_path}/out"])
    report = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [int(fields[1]) for fields in report] == [303, 303, 301, 300, 300]
    assert report[-1][-1] in result_df.inputFiles()[0]


def test_each_stage_handles_edge_cases(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = documents(make_edge_case_rows())

    def run_stage(stage):
        result_df = stage(spark, docs, data_dir)
        return result_df.columns, result_df.count()

    with ThreadPoolExecutor() as pool:
        columns, counts = zip(
            *pool.map(run_stage, dict(corpus_pipeline.STAGES).values())
        )
    assert all(
        stage_columns == corpus_pipeline.COLUMNS for stage_columns in columns[:-1]
    )
    assert counts == (6, 12, 9, 12, 12)


def test_strip_boilerplate_updates_document_length(spark):
    rows = [(doc_id, f"menu\npage {doc_id}", "xx", "site", 11) for doc_id in range(5)]
    docs = documents([*rows, (5, "menu\n", "xx", "site", 5)])
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs, "")
    assert_same_rows(
        collect_rows(stripped_df), [(n, f"page {n}", "xx", "site", 6) for n in range(5)]
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    entry_points = [*get_public_functions(queries).values(), corpus_pipeline.run]
    with ThreadPoolExecutor(6) as pool:
        assert (
            list(pool.map(lambda query: query(spark, data_dir).collect(), entry_points))
            == [[]] * 11
        )

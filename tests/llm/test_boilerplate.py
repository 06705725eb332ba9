"""Tests for per-host boilerplate removal, using reference SQL and small synthetic sites."""

from folioflow.llm import queries, sql
from folioflow.llm.boilerplate import BoilerplateRule, remove_boilerplate, url_host
from tests.llm.support import documents, make_edge_case_rows, run_sql, write_corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import simulate_large_tables


def test_matches_sql_on_sample_corpus(spark, sample):
    rows = collect_rows(queries.texts_without_boilerplate(spark, str(sample)))
    assert sum(row[-1] for row in rows) > 50
    assert_same_rows(rows, run_sql(sample, sql.TEXTS_WITHOUT_BOILERPLATE))


def test_matches_sql_on_edge_cases_and_skewed_host(spark, tmp_path):
    pages = [
        (
            doc_id,
            f" Menu\r\n\npage {doc_id}\nsame\nsame {doc_id % 9}\nMenu\n",
            None,
            host,
        )
        for doc_id, host in enumerate(["hot"] * 60 + ["", None] * 3 + ["small"] * 4)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*pages, (99, "Menu"), *make_edge_case_rows()]
    )
    with simulate_large_tables(spark):
        rows = collect_rows(queries.texts_without_boilerplate(spark, data_dir))
    assert (99, None, "", 1, 1) in rows
    assert_same_rows(rows, run_sql(tmp_path, sql.TEXTS_WITHOUT_BOILERPLATE))


def test_ratio_is_computed_per_host_over_distinct_pages(spark):
    sites = {
        "https://Over.example/": ["footer\n1", "footer\n2", "footer\n3", "4"],
        "http://at.example:80/": ["footer\n1", "footer\n2\nfooter", "3", "4"],
        "https://copies.example/": [*["footer\n1"] * 9, "2"],
    }
    docs = documents(
        (doc_id, text, None, f"{site}{doc_id}")
        for site, texts in sites.items()
        for doc_id, text in enumerate(texts)
    ).selectExpr("*", "'stale' AS n_dropped")
    cleaned_df = remove_boilerplate(
        docs, url_host("source"), BoilerplateRule(0.5, min_pages=2)
    )
    assert cleaned_df.columns == [*docs.columns, "n_lines"]
    changed_df = cleaned_df.where("n_dropped > 0").select(
        url_host("source"), "text", "host"
    )
    assert_same_rows(
        collect_rows(changed_df), [("over.example", text, "extra") for text in "123"]
    )

"""Tests that every query returns the same rows when its input tasks fail and are retried."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

from pyspark import TaskContext

from folioflow.discovery import get_public_functions
from folioflow.llm import queries
from folioflow.llm.tables import read_corpus_table
from tests.support.compare import assert_same_rows, collect_rows


def read_flaky_table(spark, data_dir, name):
    """Read a table, making each task emit half a batch and then fail on its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise RuntimeError("This task fails on purpose.")
            yield batch

    df = read_corpus_table(spark, data_dir, name)
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_lose_or_duplicate_rows(spark, data_root, vocabulary):
    def run_all_queries():
        def run_query(query):
            return collect_rows(query(spark, str(data_root / "sf0.001")))

        with ThreadPoolExecutor() as pool:
            return list(pool.map(run_query, get_public_functions(queries).values()))

    baseline_results = run_all_queries()
    with patch.object(queries, "read_corpus_table", read_flaky_table):
        retried_results = run_all_queries()
    assert all(baseline_results)
    for rows, expected in zip(retried_results, baseline_results):
        assert_same_rows(rows, expected)

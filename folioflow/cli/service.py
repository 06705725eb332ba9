"""Commands for searches, carts, reports and exports.

Commands with an optional --store fall back to the questions table when it is omitted.
"""

from functools import partial

from pyspark.sql import SparkSession

from folioflow.jobs import reports
from folioflow.jobs.search import run_searches
from folioflow.operators.ingest.audit import aggregate_ingest_counters
from folioflow.sources.rules import read_rules
from folioflow.sources.stores import get_ingest_metrics_table, read_corpus
from folioflow.sources.tables import FILES_PER_BATCH, read_table, read_table_stream
from folioflow.streaming.cache import start_hit_rate_stream
from folioflow.streaming.carts import start_cart_stream


def search(
    spark: SparkSession,
    data: str,
    output: str,
    store: str | None = None,
    index: str | None = None,
) -> None:
    """Run the queries in the searches table and write hits, totals, facets and highlights."""
    searches_df = read_table(spark, data, "searches")
    questions_df = read_corpus(spark, data, store)
    run_searches(searches_df, questions_df, read_rules(spark, data), output, index)


def watch_carts(
    spark: SparkSession,
    data: str,
    carts: str,
    progress: str,
    store: str | None = None,
    poll: str | None = None,
    batch_size: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update the active carts table as files are added to api_log."""
    requests_df = read_table_stream(spark, data, "api_log", batch_size)
    load_corpus = partial(read_corpus, spark, data, store)
    start_cart_stream(
        requests_df, load_corpus, carts, progress, poll
    ).awaitTermination()


def export_carts(
    spark: SparkSession, data: str, output: str, store: str | None = None
) -> None:
    """Export each teacher's cart as a JSON array of full documents."""
    requests_df = read_table(spark, data, "api_log")
    reports.write_cart_exports(requests_df, read_corpus(spark, data, store), output)


def export_corpus(
    spark: SparkSession, data: str, output: str, store: str | None = None
) -> None:
    """Export full documents as JSON Lines and their question statements as CSV."""
    reports.write_corpus_exports(
        read_corpus(spark, data, store).drop("message_id"), output
    )


def watch_cache(
    spark: SparkSession,
    data: str,
    rates: str,
    progress: str,
    poll: str | None = None,
    batch_size: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update search cache hit and miss counts as files are added to api_log."""
    requests_df = read_table_stream(spark, data, "api_log", batch_size)
    start_hit_rate_stream(requests_df, rates, progress, poll).awaitTermination()


def report_volume(
    spark: SparkSession, data: str, output: str, store: str | None = None
) -> None:
    """Write question and reject counts per exam as CSV."""
    feed_df = read_table(spark, data, "question_feed")
    reports.write_volume_report(read_corpus(spark, data, store), feed_df, output)


def report_ingest(spark: SparkSession, metrics: str) -> None:
    """Print cumulative stored and rejected counts and the consumer position for each partition."""
    counters_df = aggregate_ingest_counters(
        get_ingest_metrics_table(spark, metrics).read()
    )
    print(
        counters_df.orderBy("partition_no")
        .toPandas()
        .convert_dtypes()
        .to_csv(index=False),
        end="",
    )


def report_lag(spark: SparkSession, data: str, output: str) -> None:
    """Write consumer lag over time as CSV."""
    feed_df = read_table(spark, data, "question_feed")
    reports.write_lag_report(feed_df, read_table(spark, data, "metric_samples"), output)


def report_load_tests(spark: SparkSession, data: str, output: str) -> None:
    """Write each load-test scenario's latency percentiles across runs as JSON Lines."""
    reports.write_load_test_report(read_table(spark, data, "api_log"), output)

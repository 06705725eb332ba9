"""Queries on the request log and the scraped metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from folioflow.jobs.reports import write_load_test_report
from folioflow.operators.monitoring import requests, series
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.workspace import make_scratch_path
from folioflow.streaming.cache import read_hit_rates, start_hit_rate_stream


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_log")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of each scenario's latency percentiles across runs."""
    return write_load_test_report(
        _log(spark, data_dir), make_scratch_path(spark, "load_tests")
    )


def compare_runs(
    spark: SparkSession, data_dir: str, runs: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compare the latency percentiles of the given load-test runs side by side."""
    return requests.compare_runs(_log(spark, data_dir), runs)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load-test run's request rate and error rate, and flag the worst run."""
    return requests.compute_run_throughput(_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per operation and hour."""
    return requests.estimate_hourly_latency(_log(spark, data_dir))


def cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the search cache's five-minute and overall hit rates from the full log."""
    lookups = requests.extract_cache_lookups(_log(spark, data_dir))
    return requests.compute_cache_hit_rates(requests.count_cache_lookups(lookups))


def stream_cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into the cache hit rate table and return it."""
    work_dir = make_scratch_path(spark, "cache")
    stream = read_table_stream(spark, data_dir, "api_log")
    start_hit_rate_stream(
        stream, f"{work_dir}/rates", f"{work_dir}/progress"
    ).awaitTermination()
    return read_hit_rates(spark, f"{work_dir}/rates")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's trailing one-minute increase and rate, summed across instances."""
    return series.compute_counter_rates(_read_metric_samples(spark, data_dir))


def scraped_cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute cache hit rate from the service's scraped counters."""
    return series.compute_scraped_hit_rates(_read_metric_samples(spark, data_dir))


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-minute latency percentiles from cumulative histogram buckets."""
    return series.compute_histogram_quantiles(_read_metric_samples(spark, data_dir))


def histogram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and write latency percentiles over the full scraped time range."""
    return series.summarize_histograms(_read_metric_samples(spark, data_dir))


def resample_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each gauge to five-second intervals, with the sum and maximum across its series."""
    return series.resample_gauges(_read_metric_samples(spark, data_dir))

"""Latency, throughput and cache metrics from the request log.

Rows may be delivered twice, and rows with the same request_id are duplicates. Each report
deduplicates on only the columns it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, median, percentile_approx, when

from folioflow.functions.clock import HOUR, MINUTE, floor_time, seconds_between
from folioflow.functions.values import typed_literal
from folioflow.operators.percentiles import compute_exact_percentiles

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The p95 latency, in milliseconds, that each load-test scenario has to stay below.
P95_TARGETS = {"sem_cache": 500, "com_cache": 50, "misto": 500, "estresse": 2_000}

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

CACHE_WINDOW_SECONDS = 5 * MINUTE


def _select_load_test_requests(requests: DataFrame, *columns: str) -> DataFrame:
    searches = requests.where("op = 'search' AND run_no IS NOT NULL")
    return searches.select("request_id", "run_no", *columns).distinct()


def _p95_target() -> Column:
    return typed_literal(P95_TARGETS, "MAP<STRING, INT>")[col("scenario")]


def compute_run_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per load-test run and scenario."""
    latencies = _select_load_test_requests(
        requests.where("scenario IS NOT NULL"), "scenario", "latency_ms"
    )
    return compute_exact_percentiles(
        latencies, ["run_no", "scenario"], "latency_ms", PERCENTILES
    )


def summarize_load_tests(requests: DataFrame) -> DataFrame:
    """Summarize each scenario's percentiles across runs and count the runs that met the target."""
    return (
        compute_run_percentiles(requests)
        .withColumn("target_ms", _p95_target())
        .groupBy("scenario", "percentile", "target_ms")
        .agg(
            median("value").alias("median_ms"),
            F.min("value").alias("min_ms"),
            F.max("value").alias("max_ms"),
            count("*").alias("runs"),
            expr("sum(CAST(value < target_ms AS INT)) AS runs_below"),
        )
        .selectExpr(
            "scenario",
            "percentile",
            "median_ms",
            "min_ms",
            "max_ms",
            "runs",
            "target_ms",
            """max(IF(percentile = 'p95', runs_below, NULL)) OVER (PARTITION BY scenario)
                AS runs_on_target""",
        )
    )


def compare_runs(requests: DataFrame, runs: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Pivot each scenario's percentiles to one column per run, adding the target to p95 rows."""
    run_columns = (
        F.max(when(col("run_no") == run, col("value"))).alias(f"run_{run}")
        for run in runs
    )
    return (
        compute_run_percentiles(requests.where(col("run_no").isin(*runs)))
        .groupBy("scenario", "percentile")
        .agg(*run_columns)
        .withColumn("target_ms", when(col("percentile") == "p95", _p95_target()))
    )


def compute_run_throughput(requests: DataFrame) -> DataFrame:
    """Compute each run's request rate and error rate. Timeouts (null status) count as errors."""
    return (
        _select_load_test_requests(requests, "ts", "status")
        .groupBy("run_no")
        .agg(
            count("*").alias("requests"),
            seconds_between(F.min("ts"), F.max("ts")).alias("duration"),
            expr(
                "count_if(status IS NULL OR status NOT BETWEEN 200 AND 399) AS failed"
            ),
        )
        .selectExpr(
            "run_no",
            "requests",
            "try_divide(requests, duration) AS requests_per_second",
            "failed",
            "failed / requests AS error_rate",
        )
        # An unpartitioned window is safe here because there is only one row per run.
        .withColumn("is_worst", expr("error_rate = max(error_rate) OVER ()"))
    )


def estimate_hourly_latency(
    requests: DataFrame, accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate latency percentiles per operation and hour, using one mergeable sketch per group."""
    estimates = percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy)
    return (
        requests.where("latency_ms IS NOT NULL")
        .select(
            "request_id", "op", floor_time("ts", HOUR).alias("hour_start"), "latency_ms"
        )
        .distinct()
        .groupBy("op", "hour_start")
        .agg(count("*").alias("requests"), estimates.alias("estimates"))
        .withColumns(
            {f"{name}_ms": get("estimates", i) for i, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def extract_cache_lookups(requests: DataFrame) -> DataFrame:
    """Return deduplicated search requests with their window start and cache hit flag."""
    window_start = floor_time("ts", CACHE_WINDOW_SECONDS).alias("window_start")
    searches = requests.where("op = 'search'")
    return searches.select("request_id", window_start, "cache_hit").distinct()


def count_cache_lookups(lookups: DataFrame) -> DataFrame:
    """Count hits and misses per window. Searches that bypassed the cache count as neither."""
    return lookups.groupBy("window_start").agg(
        expr("count_if(cache_hit) AS hits"), expr("count_if(NOT cache_hit) AS misses")
    )


def compute_cache_hit_rates(counts: DataFrame) -> DataFrame:
    """Add a grand total row (null window) and `hit_rate`, rounded half-even to four decimals."""
    total = counts.selectExpr(
        "nvl(sum(hits), 0) AS hits", "nvl(sum(misses), 0) AS misses"
    )
    exact_rate = "try_divide(CAST(hits AS DECIMAL(19, 0)), hits + misses)"
    return counts.unionByName(total, allowMissingColumns=True).withColumn(
        "hit_rate", expr(f"CAST(bround({exact_rate}, 4) AS DOUBLE)")
    )

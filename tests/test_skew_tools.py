"""Tests that skew-aware operators match plain Spark while distributing hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    percentile,
    pmod,
    spark_partition_id,
)

from folioflow.operators.catalog.pairing import pair_files
from folioflow.operators.joins import skew_aware_join, tiled_left_join
from folioflow.operators.percentiles import compute_exact_percentiles
from folioflow.operators.ranking import salted_top_per_key, top_per_key
from folioflow.operators.sequences import Sequences, after, before, overall, cumulative
from folioflow.sources.rules import TextRules
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import override_session_settings

LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    values = [None, None, -4, 0, 3, 3, 10**6]
    records = [
        (rng.choice("aaabc"), number - 50, rng.choice(values)) for number in range(300)
    ]
    return create_df("key STRING, number INT, value INT", records)


def assert_same_frames(actual, expected):
    assert_same_rows(
        collect_rows(actual.select(*expected.columns)), collect_rows(expected)
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scan_computes_window_aggregates(spark):
    df = create_df("number INT, value INT", enumerate([5, None, 2]))
    result = Sequences([], ["number"]).scan(
        df,
        total=cumulative.sum("value"),
        earlier=before.nearest("value"),
        later=after.nearest("value"),
        size=overall.count(),
    )
    expected = [(0, 5, 5, None, 2, 3), (1, None, 5, 5, 2, 3), (2, 2, 7, 5, None, 3)]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("block_size", [1, 7])
def test_blockwise_scan_matches_single_window_scan(rows, block_size):
    scans = {
        f"{agg_name}_{index}": getattr(frame, agg_name)("value")
        for index, frame in enumerate([cumulative, before, after, overall])
        for agg_name in ("sum", "max", "nearest")
    }
    blockwise = Sequences(["key"], ["number"], floor(col("number") / block_size))
    single_window = Sequences(["key"], ["number"])
    assert_same_frames(blockwise.scan(rows, **scans), single_window.scan(rows, **scans))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_ranges_distributes_sequence_across_partitions(spark, rows, keys):
    sequences = Sequences(keys, ["number"])
    scans = {"total": cumulative.sum("value"), "next": after.nearest("value")}
    with override_session_settings(spark, LARGE_CLUSTER_SETTINGS):
        result = sequences.scan_ranges(rows, **scans)
        assert_same_frames(result, sequences.scan(rows, **scans))
        assert largest_task_share(result) < 0.25


@pytest.mark.parametrize("block_size", [9, None])
def test_state_machine_matches_sequential_loop(rows, block_size):
    def transition(state, row):
        return pmod(state * state + coalesce(row["value"], lit(1)), lit(5))

    expected, state_by_key = [], {}
    for key, number, value in sorted(collect_rows(rows), key=lambda row: row[1]):
        state = state_by_key.get(key, 0)
        expected.append((key, number, value, state))
        state_by_key[key] = (state * state + (1 if value is None else value)) % 5
    block = floor(col("number") / block_size) if block_size else None
    result = Sequences(["key"], ["number"], block).run_machine(
        rows, transition, states=5
    )
    assert_same_rows(collect_rows(result), expected)


def test_state_machine_does_not_copy_states_per_row(spark):
    """Copying the accumulated states for every row would take minutes at this input size."""
    df = spark.range(200_000).selectExpr("0 AS key", "id AS number")
    result = Sequences(["key"], ["number"]).run_machine(
        df, lambda state, _: (state + 1) % 7, 7
    )
    assert result.where("state = number % 7").count() == 200_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_distributes_hot_and_null_keys(spark, how):
    join_key = expr("CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END")
    facts = spark.range(9_000).withColumn("key", join_key)
    lookup = spark.range(8_000).selectExpr("CAST(id / 2 AS INT) AS key", "id AS detail")
    with override_session_settings(spark, LARGE_CLUSTER_SETTINGS):
        joined = skew_aware_join(facts, lookup, ["key"], "id", how)
        baseline = facts.join(lookup, "key", how)
        assert_same_frames(joined, baseline)
        assert largest_task_share(baseline) > 0.4
        assert largest_task_share(joined) < 0.1


def test_tiled_join_distributes_duplicate_rows_across_partitions(spark):
    left = create_df(
        "key INT, a INT", [(1, 0)] * 200 + [(2, 1), (3, 2), (None, 3)] * 30
    )
    right = create_df(
        "key INT, b INT", [(1, 0)] * 150 + [(2, 1), (4, 2), (None, 3)] * 20
    )
    with override_session_settings(spark, LARGE_CLUSTER_SETTINGS):
        joined = tiled_left_join(left, right, "key", tile_side=10)
        assert_same_frames(joined, left.join(right, "key", "left"))
        assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize("tasks", ["1", "8", "200"])
def test_salted_top_per_key_matches_unsalted(spark, rows, tasks):
    order = [desc("value"), "number"]
    limit = expr("IF(key = 'a', 40, 3)")
    with override_session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        salted = salted_top_per_key(rows, ["key"], order, limit, spread_by="number")
    assert_same_frames(salted, top_per_key(rows, ["key"], order, limit))


@pytest.mark.parametrize("column", ["value", "number"])
def test_exact_percentiles_match_spark_builtin(rows, column):
    fractions = {"least": 0.0, "odd": 0.37, "median": 0.5, "most": 1.0}
    expected = rows.groupBy("key").agg(
        *(
            percentile(column, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
    assert_same_frames(
        compute_exact_percentiles(rows, ["key"], column, fractions),
        expected.unpivot("key", list(fractions), "percentile", "value"),
    )


@pytest.mark.parametrize("max_subset_words", [0, 3])
def test_pairing_by_rare_words_matches_pairing_by_subsets(spark, max_subset_words):
    rng = Random(2)
    words = [f"w{number}" for number in range(14)]
    files = [
        (
            file_id,
            2021,
            rng.choice(["booklet", "key"]),
            " ".join(rng.sample(words, file_id % 7)),
        )
        for file_id in range(120)
    ]
    schema = "file_id BIGINT, ano INT, file_role STRING, norm STRING"
    courses = create_df(f"{schema}, name STRING, slug STRING, origin STRING", files)
    rules = TextRules()
    by_rare_words = pair_files(courses, rules, max_subset_words=max_subset_words)
    assert_same_frames(by_rare_words, pair_files(courses, rules))

"""Tests for quality rules and the isolation forest, using synthetic text and held-out labels."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioflow.llm.isolation_forest import IsolationForest
from folioflow.llm.quality import (
    STATISTICS,
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from folioflow.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@given(
    st.lists(st.sampled_from(["a ", "a ", "b ", "é#", "😀|", "\n", "\r", "\x1c", " "]))
)
def test_text_statistics_match_reference(pieces):
    text = "".join(pieces)
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for i in range(3)
    }
    expected = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
    }
    assert (
        expected.items()
        <= dict(zip(STATISTICS, compute_text_statistics(text.encode()))).items()
    )


def test_isolation_forest_detects_outliers_between_and_beyond_clusters():
    rng = np.random.default_rng(0)
    training_points = np.concatenate(
        [rng.normal(centre, 0.02, (500, 2)) for centre in (0.2, 0.6)]
    )
    test_points = np.array([[0.2, 0.2], [0.6, 0.6], [0.4, 0.4], [0.7, 0.7], [1.0, 1.0]])
    *inlier_scores, between_score, beyond_score, far_score = IsolationForest.grow(
        training_points, 100, 256, 0.01
    ).score(test_points)
    assert (
        max(inlier_scores) < 0.5 < min(between_score, beyond_score)
        and beyond_score < far_score <= 1
    )


@pytest.mark.parametrize(
    ("scores", "threshold"),
    [
        ([(0.4, True), (0.5, True), (0.801, False), (0.9, False), (0.95, True)], 0.65),
        ([(0.4, True), (0.9, True)], 0.7),
    ],
)
def test_calibrated_threshold_minimizes_classification_errors(spark, scores, threshold):
    actual = calibrate_threshold(
        create_df("score DOUBLE, good BOOLEAN", scores), default=0.7
    )
    assert actual == pytest.approx(threshold, abs=0.0011)


def test_base_rules_at_boundary_values(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["x"] * n_repeated)

    docs = documents(
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        )
    )
    quality_df = evaluate_quality(docs, create_df(SCHEMAS["labels"], [])).orderBy(
        "doc_id"
    )
    assert [row.base_failed for row in quality_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("labelled", [True, False])
def test_drops_low_quality_and_empty_documents(spark, labelled):
    good_rows = [(i, generate_text(i, 60 + i)) for i in range(300)]
    low_quality_rows = [
        (-i, generate_text(-i).replace(" ", "### | ")) for i in range(1, 3)
    ]
    low_quality_rows += [(None, low_quality_rows[0][1]), (299, low_quality_rows[0][1])]
    labels = [
        *((doc_id, 1) for doc_id in range(280)),
        (-1, 0),
        (-1, 1),
        (5, None),
        (None, 0),
    ]
    docs = documents([*good_rows, *low_quality_rows, *make_edge_case_rows()])
    labels_df = with_conflicting_columns(
        create_df(SCHEMAS["labels"], labels if labelled else [])
    )
    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    valid_edge_case_rows = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")),
        [*good_rows, *valid_edge_case_rows],
    )


def test_accuracy_on_held_out_labels(spark, sample):
    docs, labels_df = (
        read_corpus_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(docs, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    held_out_df = quality_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        collect_rows(
            held_out_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1

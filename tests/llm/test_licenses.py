"""Tests for license scanning, using a reference search for base phrases and edited notices."""

import random
import re

import pytest

from folioflow.llm.license_templates import NOTICES
from folioflow.llm.licenses import find_license_spans, scan_licenses
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import simulate_large_tables

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MIT = NOTICES[0][1]


def reference_license_scan(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, BASE_LICENSE_PHRASES[phrase])
        for size in (2, 3)
        for start in range(len(words) - size + 1)
        if (phrase := " ".join(words[start : start + size])) in BASE_LICENSE_PHRASES
    ]
    starts = [start for start, _ in matches]
    span = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *span,
        ",".join(sorted({label for _, label in matches})),
    )


def test_counts_every_base_phrase_occurrence(spark):
    rng = random.Random(4)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "general public",
        "lesser",
        "é",
        "MİT",
    ]
    separators = [" ", " ", "_", "-\n", " ", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(length))
        for length in [*range(12), 300, 1_500] * 3
    ]
    texts += ["x " * offset + "general public license" for offset in range(252, 258)]
    texts += [f"mit{chr(code_point)}license" for code_point in range(0x82)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-1, generate_text("long", 100_000) + " MIT License"),
    ]
    actual = collect_rows(scan_licenses(documents(rows)))
    assert_same_rows(
        [row[:6] for row in actual], [reference_license_scan(*row) for row in set(rows)]
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == bool(labels)


def test_each_notice_matches_only_its_own_label(spark):
    docs = documents(
        enumerate(
            f"{generate_text(1, 9)} {text} {generate_text(2)}" for _, text in NOTICES
        )
    )
    spans_df = find_license_spans(docs).where("NOT is_base")
    expected = [(doc_id, label, 9, 1.0) for doc_id, (label, _) in enumerate(NOTICES)]
    assert_same_rows(
        collect_rows(spans_df.select("doc_id", "label", "first_word", "similarity")),
        expected,
    )


def test_merges_votes_from_nearby_diagonals_and_verifies_spans(spark):
    words = MIT.split()
    edited_words = [
        *words[:10],
        "very",
        "kindly",
        *words[10:20],
        *words[23:35],
        "other",
        *words[36:],
    ]
    texts = {
        1: " ".join(edited_words),
        2: f"{MIT}\n{MIT.upper()}",
        3: " ".join(words[:30]),
        4: " ".join([*words[25:], *words[:25]]),
        5: " ".join([*words[:25], generate_text(5), *words[25:]]),
    }
    spans_df = find_license_spans(documents(texts.items())).drop("label", "is_base")
    assert_same_rows(
        collect_rows(spans_df),
        [(1, 0, 47, 1 - 6 / 49), (2, 0, 48, 1.0), (2, 49, 97, 1.0)],
    )


@pytest.mark.parametrize(
    ("templates", "labels"),
    [
        (
            [("own", "Copyleft", None), ("own", "copyleft!", None), ("x", None, True)],
            "own",
        ),
        ([(None, "copyleft", True)], ""),
    ],
)
def test_custom_templates_without_broadcast(spark, templates, labels):
    templates_df = create_df("label STRING, text STRING, is_base BOOLEAN", templates)
    with simulate_large_tables(spark):
        result_df = scan_licenses(
            documents([(1, "MIT License, COPYLEFT")]), templates_df
        )
        assert collect_rows(result_df.select("n_words", "n_base", "labels")) == [
            (3, 0, labels)
        ]

"""Tests for language identification on held-out documents and synthetic languages."""

import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from folioflow.llm import queries
from folioflow.llm.documents import text_bytes
from folioflow.llm.language import (
    LanguageRule,
    Vectorizer,
    fit_languages,
    identify_languages,
)
from folioflow.llm.tables import read_corpus_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support.compare import collect_rows


def generate_language_sample(alphabet, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(60)
    )


def reference_ngram_counts(text, gram_chars=3):
    """Return sorted (bucket, count) pairs by hashing the text's n-grams one at a time."""
    lowercased = text.decode(errors="replace").lower()
    words = "".join(char if char.isalpha() else " " for char in lowercased).split()
    padded_text = f" {' '.join(words)} " if words else ""
    counts = Counter()
    for start in range(len(padded_text)):
        ngram_hash = 0
        for character in padded_text[start : start + gram_chars]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return sorted(counts.items())


@pytest.fixture(scope="module")
def is_letter():
    return np.array(
        [chr(code_point).isalpha() for code_point in range(sys.maxunicode + 1)]
    )


@pytest.fixture(scope="module")
def examples():
    """Return training rows for two languages, the second of which uses two scripts."""
    first_language_rows = [
        (doc_id, generate_text(doc_id), "aa") for doc_id in range(40)
    ]
    return first_language_rows + [
        (100 + n, generate_language_sample(("kwxyz", "жщюяф")[n % 2], n), "bb")
        for n in range(40)
    ]


@settings(deadline=None)
@given(
    text=st.text("aBÉßẞİıǅΣσςЖ𐐀漢\u0307'.1 \n", max_size=30).map(str.encode)
    | st.binary(),
    gram_chars=st.integers(1, 5),
)
def test_ngram_counts_match_reference(is_letter, text, gram_chars):
    counts = Vectorizer(gram_chars, is_letter).counts(text)
    assert list(zip(*counts)) == reference_ngram_counts(text, gram_chars)


def test_lowercasing_matches_python_for_all_cased_characters(is_letter):
    vectorizer = Vectorizer(3, is_letter)
    cased_chars = (
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.lower() != char.upper()
    )
    for char in cased_chars:
        for text in (f"{char}a a{char}".encode(), f"{char}Σ".encode()):
            assert list(zip(*vectorizer.counts(text))) == reference_ngram_counts(text)


def test_idf_counts_each_row_once_without_computing_term_frequencies(spark, is_letter):
    class VectorizerWithoutCounts(Vectorizer):
        counts = None

    rows = [*make_edge_case_rows(), *[(1, "eco eco eco")] * 600]
    training_df = documents(rows).select(text_bytes().alias("text")).coalesce(1)
    doc_frequencies = np.ones(2**16, np.float32)
    for _, text in rows:
        doc_frequencies[
            [bucket for bucket, _ in reference_ngram_counts((text or "").encode())]
        ] += 1
    vectorizer = VectorizerWithoutCounts(3, is_letter).fitted_to(training_df)
    np.testing.assert_array_equal(
        vectorizer.idf, 1 + np.log((len(rows) + 1) / doc_frequencies)
    )


def test_accuracy_on_held_out_documents(spark, sample):
    docs = read_corpus_table(spark, str(sample), "documents")
    true_languages = dict(collect_rows(docs.select("doc_id", "lang")))
    rows = queries.language_predictions(spark, str(sample)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    def make_row(doc_id):
        held_out = zlib.crc32(b"%d" % doc_id) % 4 == 2
        return (
            (doc_id, generate_language_sample("xyz", doc_id), "hidden")
            if held_out
            else (doc_id, "ba ce", "aa")
        )

    data_dir = write_corpus(tmp_path, documents=map(make_row, range(20)))
    predictions_df = queries.language_predictions(spark, data_dir)
    assert collect_rows(predictions_df.select("lang_pred").distinct()) == [("aa",)]


def test_multiple_centroids_improve_score_for_multi_script_language(spark, examples):
    text = generate_language_sample("жщюяф", "new").encode()
    docs = documents(examples)
    multi_centroid_model, single_centroid_model = (
        fit_languages(docs, LanguageRule(centroids=count)) for count in (4, 1)
    )
    assert (
        multi_centroid_model.nearest(text)[0]
        == single_centroid_model.nearest(text)[0]
        == "bb"
    )
    assert (
        multi_centroid_model.nearest(text)[1]
        > single_centroid_model.nearest(text)[1] + 0.15
    )


def test_fits_languages_with_only_duplicate_documents(spark):
    duplicate_rows = [
        (doc_id, generate_text(doc_id % 5), f"l{doc_id % 5}") for doc_id in range(1_000)
    ]
    model = fit_languages(documents(duplicate_rows), LanguageRule(sample_rows=2))
    assert model.languages == ["l0", "l1", "l2", "l3", "l4"]


def test_handles_edge_cases_and_rejects_unknown_languages(spark, examples):
    unknown_rows = [
        (-1, generate_language_sample("αβγδε", 1)),
        (-2, "12 + ² = ½ _"),
        (-3, "?!", "cc"),
    ]
    result = identify_languages(
        documents([*examples, *unknown_rows, *make_edge_case_rows()])
    ).collect()
    assert len(result) == len(examples) + len(unknown_rows) + len(make_edge_case_rows())
    by_id = {row.doc_id: row for row in result}
    assert all(by_id[doc_id].language == lang for doc_id, _, lang in examples)
    assert by_id[-1].lang_pred in ("aa", "bb") and by_id[-1].language == "und"
    for doc_id in (-2, -3, 9_000, 9_001, 9_002):
        assert tuple(by_id[doc_id])[1:] == ("und", 0.0, True, "und")
    assert by_id[9_006].language == by_id[None].language == "aa"


def test_language_is_undetermined_without_training_examples(spark):
    result_df = identify_languages(documents([(1, "some text")]))
    assert collect_rows(result_df) == [(1, "und", 0.0, True, "und")]


def test_raises_when_max_languages_is_exceeded(spark, examples):
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(documents(examples), LanguageRule(max_languages=1))

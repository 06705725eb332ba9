"""Tests for the most error-prone business rules, with hand-computed expected results.

The exam text, including its OCR errors, is synthetic.
"""

from math import log

import pytest

from folioflow.operators.carts.replay import (
    extract_cart_operations,
    compute_operation_statuses,
)
from folioflow.operators.classify.naive_bayes import NaiveBayes
from folioflow.operators.extraction import anatomy, segments
from folioflow.operators.extraction.answer_keys import read_answer_keys
from folioflow.operators.extraction.cleaning import filter_booklet_lines
from folioflow.operators.extraction.rubrics import split_rubrics
from folioflow.operators.extraction.stages import ExtractionPipeline
from folioflow.operators.layout.matrices import assign_matrix_versions
from folioflow.operators.monitoring.series import (
    compute_counter_rates,
    summarize_histograms,
)
from folioflow.operators.search.batch import SearchBatch
from folioflow.operators.shop.facts import compute_logistics_summary
from folioflow.sources.rules import Synonym, TextRules
from tests.support.build import at, document, create_df
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def assert_columns(df, columns, expected):
    assert_same_rows(collect_rows(df.select(*columns.split())), expected)


def make_exam_lines(kind, text, file_id=1, is_ocr=False):
    """Build `exam_lines` rows from text that uses '/' as the line separator."""
    return [
        (file_id, kind, line_no, 1, line, is_ocr)
        for line_no, line in enumerate(text.split("/"), 1)
    ]


def parse_questions(text, is_ocr=False):
    lines = filter_booklet_lines(
        create_df("exam_lines", make_exam_lines("prova", text, is_ocr=is_ocr))
    )
    bodies = segments.with_body(segments.question_segments(lines))
    return anatomy.with_statement(anatomy.with_options(bodies))


def make_extraction(paths, lines=()):
    files = create_df("exam_files", enumerate(paths, 1))
    return ExtractionPipeline(
        files, create_df("exam_pages", []), create_df("exam_lines", lines), TextRules()
    )


def test_checkout_is_counted_once_per_delivery_update_of_same_user():
    checkouts = [(1, 5.0), (1, 7.0), (2, 100.0), (None, 0.5)]
    events = [
        {"action": "checkout", "user_id": user, "price": price}
        for user, price in checkouts
    ]
    events += [
        {"action": "delivery_status_update", "user_id": 1, "delivery_status": "sent"}
    ] * 3
    summary = compute_logistics_summary(
        create_df("shop_events", [e | {"event_id": "e"} for e in events])
    )
    expected = [("sent", 6, 36.0), (None, 1, 100.5)]
    assert_columns(summary, "delivery_status orders_count total_order_value", expected)


def test_ocr_corrected_number_must_follow_last_accepted_number():
    # The first 8 is too far from 4, so it is rejected and cannot validate 10.
    # Once 5 is accepted, the second 8 is within range.
    text = "QUESTÃO 4/QUESTÃO B/QUESTÃO lO/QUEST0O S/QUESTÃO OB"
    assert_columns(
        parse_questions(text, is_ocr=True), "seq numero", [(1, 4), (2, 5), (3, 8)]
    )
    assert_columns(parse_questions(text), "seq numero", [(1, 4)])


def test_booklet_ends_when_question_numbering_restarts():
    text = "capa/QUESTÃO 6/QUESTÃO 06/sal/QUESTÃO DISCURSIVA 1/sol/QUESTÃO 2/opinião/QUESTÃO 7"
    assert_columns(parse_questions(text), "numero enunciado", [(6, "sal"), (1, "sol")])


def test_leading_article_is_not_parsed_as_option_a():
    text = (
        "QUESTÃO 1/A maré sobe/duas vezes./ LIMA, R. Marés, 2010./ Por quê?"
        "/A lua/B vento/forte/C sol/D sal/A gosto"
    )
    passage = "A maré sobe duas vezes.\n\nLIMA, R. Marés, 2010."
    expected = [(passage, "Por quê?", ["lua", "vento forte", "sol", "sal A gosto"])]
    assert_columns(parse_questions(text), "texto_base enunciado options", expected)


def test_bullets_are_option_markers_only_on_ocr_pages():
    text = (
        "QUESTÃO 1/Assinale./©um/O dois/(C) três/0quatro/Q cinco/seis/CADERNO GERAL 3"
    )
    options = ["um", "dois", "três", "quatro", "cinco seis"]
    assert_columns(parse_questions(text, is_ocr=True), "options", [(options,)])
    assert_columns(parse_questions(text), "options", [([],)])


def test_answer_key_is_parsed_as_grid_only_with_enough_answers():
    key_lines = create_df(
        "exam_lines", make_exam_lines("gabarito", "1/2/3/b/Anulado/D/02/E/4/5/A")
    )
    as_grid = [(1, "B"), (2, "E"), (3, "D")]
    assert_columns(
        read_answer_keys(key_lines, min_grid_answers=3), "numero answer", as_grid
    )
    as_pairs = [(2, "E"), (3, "B"), (5, "A")]
    assert_columns(
        read_answer_keys(key_lines, min_grid_answers=4), "numero answer", as_pairs
    )


def test_rubric_headings_can_span_or_share_lines():
    text = "capa PADRÃO DE/RESPOSTA justi/fique PADRÃO RESPOSTA PADRÃO RESPOSTA cite/NOVEMBRO/x"
    rubrics = split_rubrics(create_df("exam_lines", make_exam_lines("padrao", text)))
    assert_columns(rubrics, "ordinal rubric", [(1, "justifique"), (2, ""), (3, "cite")])


def test_repeated_item_starts_new_matrix_version():
    grid = {"cells": [[item, "A"] for item in "4567547"]}
    pages = create_df(
        "exam_pages", [{"file_id": 1, "kind": "matriz", "page": 1, "grids": [grid]}]
    )
    assert_columns(
        assign_matrix_versions(pages),
        "row_no version",
        enumerate([1, 1, 1, 1, 2, 2, 2], 1),
    )


def test_pairing_marks_tied_matches_as_ambiguous():
    booklets = [
        f"2021/prova/{name}.pdf" for name in ("artes", "música_sacra", "direito")
    ]
    keys = [
        f"2021/gabarito/{name}.pdf"
        for name in ("artes_visuais", "artes_cenicas", "MUSICA")
    ]
    pairs = make_extraction(booklets + keys + ["2019/gabarito/direito.pdf"]).pairs()
    expected = [
        (1, "ambiguous", None, 0.5),
        (2, "similar", 6, 0.5),
        (3, "none", None, None),
    ]
    assert_columns(
        pairs.where("file_role = 'key'"), "file_id outcome paired_id score", expected
    )


def test_ocr_booklet_requires_60_percent_answer_key_coverage():
    paths, lines = [], []
    for course, question_count in (("artes", 2), ("letras", 3)):
        paths += [f"2021/prova/{course}.pdf", f"2021/gabarito/{course}.pdf"]
        booklet = "".join(
            f"QUESTÃO {n + 1}/Qual?/A a/B b/C c/D d/" for n in range(question_count)
        )
        lines += make_exam_lines("prova", booklet, len(paths) - 1, is_ocr=True)
        lines += make_exam_lines(
            "gabarito", "1/A/2/B/3/ANULADA/4/D/5/A/6/***", len(paths)
        )
    extraction = make_extraction(paths, lines)
    assert_columns(
        extraction.corpus(), "id", [(f"2021-letras-fg-q0{n}",) for n in (1, 2, 3)]
    )
    expected_rejects = [(f"2021-artes-fg-q0{n}", "booklet") for n in (1, 2)]
    assert_columns(extraction.rejects(), "id level", expected_rejects)


def test_search_scores_phrases_and_hides_rubrics_from_students():
    synonyms = (Synonym("bacia do rio", "rio"), Synonym("vale", "rio"))
    rules = TextRules(
        synonyms=synonyms, suffixes=("s",), search_stop_words=("do", "de")
    )
    questions = [
        document("phrase", enunciado="Bacias de rios", gabarito="B"),
        document("apart", enunciado="rio bacia seca hoje", padrao_resposta="vale"),
    ]
    searches = create_df(
        "searches", [(1, "estudante", "VALE"), (2, "professor", "VALE")]
    )
    batch = SearchBatch(searches, create_df("questions", questions), rules)
    statement_score = (
        3 * 2 * log(1 + 0.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 3))
    )
    rubric_score = log(1 + 0.5 / 1.5)
    expected_hits = [
        (1, "phrase", statement_score, None),
        (2, "phrase", statement_score, "B"),
        (2, "apart", rubric_score, None),
    ]
    assert_columns(batch.pages(), "search_id id score gabarito", expected_hits)
    expected_highlights = [("<mark>Bacias</mark> de <mark>rios</mark>",)]
    assert_columns(
        batch.fragments().where("search_id = 1"), "fragment_1", expected_highlights
    )


def test_unseen_tokens_penalize_class_with_more_training_tokens():
    samples = [("1", "A", "A.", "chuva chuva vento"), ("2", "B", "B.", "museu")]
    schema = "id STRING, class_code STRING, label STRING, text STRING"
    model = NaiveBayes.fit(create_df(schema, samples), TextRules())
    documents = [("known", ["chuva"]), ("unseen", ["outra"]), ("empty", [])]
    predictions = model.predict(create_df("id STRING, tokens ARRAY<STRING>", documents))
    expected = [
        ("known", "A", log(3 / 12)),
        ("unseen", "B", log(1 / 8)),
        ("empty", "A", log(0.5)),
    ]
    assert_columns(predictions, "id class_code log_score", expected)


def test_rejected_add_does_not_refresh_cart_ttl():
    steps = [
        (0, "add", "a", 201, 1),
        (1, "add", "unknown", 404, 1),
        (23, "add", "a", 409, 1),
        (24, "add", "a", 201, 1),
        (47, "add", "b", 201, 2),
        (70, "remove", "a", 204, 1),
        (71, "remove", "b", 404, 0),
    ]
    log_rows = [
        (hour, at(hours=hour), 1, None, op, question)
        for hour, op, question, *_ in steps
    ]
    questions = create_df("questions", map(document, "ab"))
    statuses = compute_operation_statuses(
        extract_cart_operations(create_df("api_log", log_rows)), questions
    )
    assert_columns(
        statuses, "request_id status cart_size", [(s[0], *s[3:]) for s in steps]
    )


def test_counter_decrease_is_treated_as_reset():
    samples = [
        ("x_total", "a", "", at(second), n)
        for second, n in [(0, 50), (10, 60), (30, 5)]
    ]
    rates = compute_counter_rates(create_df("metric_samples", samples), step_seconds=30)
    assert_columns(
        rates, "step_ts increase rate", [(at(30), 15.0, 0.5), (at(60), 5.0, 0.25)]
    )


def test_quantiles_are_interpolated_and_capped_at_highest_finite_bound():
    counts = {"1": 40, "3": 96, "+Inf": 100}
    samples = [
        ("x_bucket", "a", le, at(t), t * n) for le, n in counts.items() for t in (0, 1)
    ]
    expected = [(1 + 2 * 10 / 56, 1 + 2 * 55 / 56, 3.0)]
    assert_columns(
        summarize_histograms(create_df("metric_samples", samples)),
        "p50 p95 p99",
        expected,
    )

"""Tests that texts of about 1 MB are fully processed. Quadratic algorithms would not finish."""

import pytest

from folioflow.operators.catalog.links import extract_links
from folioflow.operators.ingest.validation import verdicts
from folioflow.operators.search.analysis import analyze_fields
from folioflow.operators.search.batch import SearchBatch
from folioflow.operators.search.index import build_postings
from folioflow.sources.rules import TextRules
from tests.support.build import document, create_df, message
from tests.support.compare import collect_rows

pytestmark = pytest.mark.usefixtures("spark")

WORD_COUNT = 200_000


def test_indexes_every_word_in_long_passage():
    passage = " ".join(f"w{number}" for number in range(WORD_COUNT))
    questions = create_df(
        "questions", [document("a", enunciado="", texto_base=passage)]
    )
    postings = build_postings(analyze_fields(questions, TextRules()))
    assert collect_rows(postings.selectExpr("count(*)", "max(positions[0])")) == [
        (WORD_COUNT, WORD_COUNT - 1)
    ]


def test_highlights_every_match_in_long_passage():
    questions = create_df(
        "questions", [document("a", texto_base="eco " * WORD_COUNT + "fim")]
    )
    batch = SearchBatch(
        create_df("searches", [(1, "estudante", "eco fim")]), questions, TextRules()
    )
    assert batch.fragments().first().matched_tokens == WORD_COUNT + 1
    assert batch.full_texts().first().texto_base_html.count("<mark>") == WORD_COUNT + 1


def test_extracts_link_after_long_markup():
    html = f"<!--{'-' * WORD_COUNT}--><a href=a.pdf {'x ' * WORD_COUNT}>{'<i></i>' * WORD_COUNT}fim</a>"
    links = extract_links(create_df("listing_pages", [(1, 2021, "url", html)]))
    assert collect_rows(links.select("url", "rotulo")) == [("a.pdf", "fim")]


def test_validates_last_element_of_long_array():
    feed = create_df(
        "question_feed",
        [message(1, document("a", habilidades=["ler"] * WORD_COUNT + [1]))],
    )
    assert collect_rows(verdicts(feed)) == [(1, "esquema_invalido", "habilidades")]

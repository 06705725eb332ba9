"""Tests for detecting verbatim, edited and re-parameterised copies of synthetic benchmark items."""

import re

import pyarrow.parquet as pq
import pytest

from folioflow.llm import queries
from folioflow.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    flag_contaminated,
)
from folioflow.llm.placeholders import canonicalize
from folioflow.llm.tables import SCHEMAS
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import simulate_large_tables

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to school."
    " How many {4} farther than {5} does {6} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, 5, "miles", "Alice", "Bob"
)
SHORT_ITEM = "Which river flows through old Vienna?"
NUMERIC_ITEM = " ".join(map(str, range(100, 120)))
LONG_ITEM = generate_text("item", 60)
BENCHMARK_ITEMS = [
    *enumerate(
        [
            LONG_ITEM,
            ORIGINAL_QUESTION,
            SHORT_ITEM,
            NUMERIC_ITEM,
            LONG_ITEM,
            "yes or no",
            "",
            None,
        ]
    ),
    (0, LONG_ITEM),
]

# (text, expected benchmark item ID, expected number of changed slots)
CONTAMINATED_CASES = [
    (ORIGINAL_QUESTION, 1, 0),
    (ORIGINAL_QUESTION.upper(), 1, 0),
    (ORIGINAL_QUESTION.title().replace(" ", "\n* "), 1, 0),
    (QUESTION_TEMPLATE.format("Zoë", "Chen", 2.5, "twelve", "km", "Zoë", "Chen"), 1, 9),
    (SHORT_ITEM.replace("Vienna", "Cairo"), 2, 1),
    (NUMERIC_ITEM, 3, 0),
    (LONG_ITEM, 0, 0),
    (" ".join(LONG_ITEM.split()[20:33]), 0, 0),
    (
        " ".join(
            LONG_ITEM.split()[:9] + ["inserted", "words"] + LONG_ITEM.split()[9:18]
        ),
        0,
        0,
    ),
    (generate_text("before", 100_000) + " " + ORIGINAL_QUESTION, 1, 0),
]
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Zoë", "Chen", 2, 7, "km", "Ivo", "Una"),
    QUESTION_TEMPLATE.format("Zoë", "Chen", 2, 7, "km", "Chen", "Zoë"),
    " ".join(map(str, range(200, 220))),
    " ".join(LONG_ITEM.split()[20:32]),
    "yes or no",
]


def benchmark(items=BENCHMARK_ITEMS):
    return with_conflicting_columns(create_df(SCHEMAS["benchmark"], items))


def wrap_in_filler_text(text):
    return f"{generate_text('before', 245)} {text} {generate_text('after')}"


@pytest.fixture(scope="module")
def rows():
    contaminated_rows = [
        (doc_id, wrap_in_filler_text(text))
        for doc_id, (text, _, _) in enumerate(CONTAMINATED_CASES)
    ]
    return contaminated_rows, [
        *enumerate(map(wrap_in_filler_text, CLEAN_TEXTS), 100),
        *make_edge_case_rows(),
    ]


def test_canonicalize_tokenizes_and_substitutes_placeholders(spark):
    docs = documents([(1, "The Zoë's 1,200.5km—€3 x² cafe\u0301_a1b 漢字かな. 𐐨𐐩 😀")])
    ((_, words, template),) = collect_rows(canonicalize(docs, docs.doc_id))
    assert (
        words == "the zoë s 1,200.5 km € 3 x² cafe\u0301 a 1 b 漢 字 か な 𐐨𐐩".split()
    )
    assert template[:8] == "the <name> s <number> <unit> <unit> <number> x²".split()


def test_flags_contaminated_documents_but_not_near_misses(spark, rows):
    contaminated_rows, clean_rows = rows
    flagged_df = flag_contaminated(
        documents([*contaminated_rows, *clean_rows]), benchmark()
    )
    expected = [
        (doc_id, True, 1, item_id, changed_slots)
        for doc_id, (_, item_id, changed_slots) in enumerate(CONTAMINATED_CASES)
    ]
    expected += [(doc_id, False, 0, None, 0) for doc_id, _ in clean_rows]
    result_df = flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "changed_slots"
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_drops_only_contaminated_rows_when_benchmark_is_split_into_blocks(spark, rows):
    contaminated_rows, clean_rows = rows
    docs = documents(
        [
            *contaminated_rows[:-1],
            (None, ORIGINAL_QUESTION),
            (100, ORIGINAL_QUESTION),
            (100, ORIGINAL_QUESTION),
            *clean_rows,
        ]
    )
    with simulate_large_tables(spark):
        decontaminated_df = decontaminate(
            docs, benchmark(), ContaminationRule(broadcast_windows=100)
        )
        assert decontaminated_df.columns == docs.columns
        assert_same_rows(
            collect_rows(decontaminated_df.select("doc_id", "text")), clean_rows
        )


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contaminated(documents([(1, ORIGINAL_QUESTION)]), benchmark([]))
    assert collect_rows(flagged_df) == [(1, False, 0, None, 0, 0.0, 0)]


def test_matches_substring_search_on_sample_corpus(spark, sample):
    def read_normalized_texts(table_name):
        rows = (
            pq.read_table(sample / f"{table_name}.parquet").select([0, 1]).to_pylist()
        )
        pairs = (row.values() for row in rows)
        return {
            key: " ".join(["", *re.findall(r"\w+", text.lower()), ""])
            for key, text in pairs
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    flagged_df = queries.benchmark_contamination(spark, str(sample))
    assert_same_rows(
        collect_rows(flagged_df.select("doc_id", "contaminated")), expected
    )

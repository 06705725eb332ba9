"""Tests for values and label sets that exceed typical parser and model size limits."""

import json

import pytest
from pyspark.sql.functions import expr, length, lit, replace
from folioflow.jobs.store import merge_messages
from folioflow.operators.classify.naive_bayes import NaiveBayes
from folioflow.operators.shop.events import clean_events
from folioflow.sources.rules import MAX_RULES_SETTING, TextRules
from tests.support.build import at, document, create_df
from tests.support.compare import collect_rows

LARGE_TEXT_LENGTH = 21_000_000


def expand_placeholder(column):
    """Replace the column's single '~' placeholder with a string of LARGE_TEXT_LENGTH characters."""
    return replace(
        column, lit("~"), expr(f"repeat(substr({column}, 3, 1), {LARGE_TEXT_LENGTH})")
    )


def test_event_with_very_large_field_is_not_dropped(spark):
    raw_log = create_df(
        "line STRING", [(json.dumps({"event_id": "e", "product_name": "~"}),)]
    )
    events = clean_events(
        raw_log.repartition(1).withColumn("line", expand_placeholder("line"))
    )
    assert collect_rows(events.select(length("product_name"))) == [(LARGE_TEXT_LENGTH,)]


def test_naive_bayes_supports_over_ten_thousand_classes(spark):
    def encode_as_word(number):
        return "".join("abcdefghij"[int(digit)] for digit in f"{number:05d}")

    samples = [
        (f"s{n:05d}", f"C{n}", f"C{n}. Label", encode_as_word(n)) for n in range(10_001)
    ]
    schema = "id STRING, class_code STRING, label STRING, text STRING"
    model = NaiveBayes.fit(create_df(schema, samples), TextRules())
    assert model.parameters().count() == 10_001
    documents = create_df(
        "id STRING, tokens ARRAY<STRING>",
        [("a", [encode_as_word(10_000)]), ("b", ["other"])],
    )
    predictions = model.predict(documents).select("id", "class_code")
    assert sorted(collect_rows(predictions)) == [("a", "C10000"), ("b", "C0")]


def test_rule_limit_is_configurable(spark):
    table = create_df(
        "text_rules", [(n, "search_stop", f"w{n}") for n in range(10_001)]
    )
    assert len(TextRules.from_table(table).search_stop_words) == 10_001
    spark.conf.set(MAX_RULES_SETTING, "100")
    try:
        with pytest.raises(ValueError, match=MAX_RULES_SETTING):
            TextRules.from_table(table)
    finally:
        spark.conf.unset(MAX_RULES_SETTING)

"""Unit tests for column expressions. The corrupted text and malformed JSON are synthetic."""

import re
from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioflow.functions import clock, glyphs, ids, json_values, names, text
from folioflow.functions.booklets import is_noise
from tests.support.build import create_df
from tests.support.compare import collect_rows
from tests.support.settings import override_session_settings

pytestmark = pytest.mark.usefixtures("spark")


def apply_to_values(column_fn, values):
    """Apply a column function to each string and return a dict of input to result."""
    inputs = create_df("value STRING", [(value,) for value in values])
    return dict(
        collect_rows(inputs.select("value", column_fn("value").alias("result")))
    )


def assert_maps(column_fn, cases):
    assert apply_to_values(column_fn, cases) == cases


@given(st.lists(st.text("ab. ", max_size=4)), st.text("ab. ", max_size=6))
def test_any_of_matches_longest_literal(literals, subject):
    match = re.match(text.any_of(literals), subject)
    longest = max((s for s in literals if subject.startswith(s)), key=len, default=None)
    assert (match and match[0]) == longest


def test_collapse_space_and_trim_handle_unicode_whitespace():
    assert_maps(text.collapse_space, {"\xa0a \n b　": "a b", " ": "", None: None})
    assert_maps(text.trim, {"\xa0 a b\t": "a b"})


def test_repair_line_fixes_extraction_artifacts():
    cases = {
        "questi onário": "questionário",
        "grá\xadﬁ co": "gráfico",
        "aƟ vo le\x07Ʃ ra": "ativo lettra",
        "fim\tVALID EXAM2021EKAME 2023": "fim ",
        "off the": "offthe",
        "fi Maiúscula": "fi Maiúscula",
        "ti ver": "ti ver",
    }
    assert_maps(glyphs.repair_line, cases)


def test_ligature_repair_reaches_fixed_point_in_one_pass():
    def repair_until_stable(value):
        gap_pattern = re.compile(r"(fi|fl|tt|ff|\w(?:ti|tí|fí))\s(?=[a-zà-ú])")
        while (repaired := gap_pattern.sub(r"\1", value)) != value:
            value = repaired
        return value

    texts = ["".join(letters) + " x" for letters in product("fití ", repeat=6)]
    assert apply_to_values(glyphs.repair_ligatures, texts) == {
        value: repair_until_stable(value) for value in texts
    }


def test_illegibility_thresholds_for_unusual_and_non_latin_letters():
    cases = {
        "ƀ" * 14: False,
        "ƀ" * 15: True,
        "Ɵ" * 99: False,
        "a" * 34 + "ж" * 6: False,
        "a" * 33 + "ж" * 7: True,
        "ж" * 39: False,
    }
    assert_maps(lambda value: glyphs.measure_legibility(value).illegible, cases)


def test_is_noise_detects_page_boilerplate_and_running_header():
    lines = [" 12 ", "1234", "*r01*", "\xa0", "QUÍMICA ", "Quimica", "área livre"]
    df = create_df("line STRING, header STRING", product(lines, ["Química", None]))
    content_rows = collect_rows(df.where(~is_noise("line", "header")))
    assert set(content_rows) == {
        *product(["1234", "Quimica"], ["Química", None]),
        ("QUÍMICA ", None),
    }


def test_name_normalization_ignores_case_accents_and_separators():
    spellings = ["Ciência_da.COMPUTAÇÃO.pdf", " ciencia-da  computacao"]
    slugs = apply_to_values(
        lambda value: names.slug(names.normalize_name(value)), spellings
    )
    assert set(slugs.values()) == {"ciencia-computacao"}
    assert_maps(names.title_case, {"A ARTE DE ÓPERA": "A Arte de Ópera"})


def test_extracts_exam_key_and_course_slug_from_id():
    assert_maps(
        ids.exam_key, {"2021-eng-civil-ce-q09": "2021-eng-civil", "a-b": "a", "a": "a"}
    )
    assert_maps(
        ids.extract_course_slug,
        {"2021-eng-civil-ce-q09": "eng-civil", "a-b-c": "a-b-c"},
    )


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    noon = datetime(2026, 3, 8, 12, tzinfo=UTC)
    valid = [
        "2026-03-08T12:00Z",
        "2026-03-08T09:00:00.0-03:00",
        "2026-03-08 12",
        "20260308T12",
    ]
    invalid = [
        "2026",
        "12:00",
        "2026-13-01T00:00:00Z",
        "2026-03-08T12:00:00 sharp",
        "now",
        None,
    ]
    with override_session_settings(
        spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        assert_maps(
            clock.parse_instant, dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
        )
        formatted = apply_to_values(
            lambda value: clock.format_utc_timestamp(clock.parse_instant(value)), valid
        )
    assert set(formatted.values()) == {"2026-03-08 12:00:00"}


def test_parse_json_record_requires_single_object_and_validates_each_field():
    invalid_records = [
        "",
        "null",
        "7",
        '[{"n": 1}]',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        '{"n": NaN}',
    ]
    cases = dict.fromkeys(
        [*invalid_records, r'{"s": "a\q", "n": 1}', '{"n": 1}]}', None]
    ) | {
        ' {"n": 1, "s": "a", "other": []} ': {"n": 1, "s": "a"},
        '{"n": "1", "s": "a"}': {"n": None, "s": "a"},
        '{"n": {"s": "inner"}, "s": 5}': {"n": None, "s": "5"},
        '{"n": 9223372036854775808}': {"n": None, "s": None},
    }
    assert_maps(
        lambda value: json_values.parse_json_record(
            value, {"n": "BIGINT", "s": "STRING"}
        ),
        cases,
    )

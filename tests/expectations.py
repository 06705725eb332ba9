"""Verify named query results against equivalent SQL or a reference model.

Queries with more than one valid output are verified with property checks instead.
"""

import json
import re
from importlib import import_module

from folioflow.plans import get_named_queries
from folioflow.plans.sql import get_equivalent_sql
from tests.models import carts, ingest, search
from tests.support.compare import assert_same_rows
from tests.support.tables import Tables, group_rows

QUERIES = get_named_queries()


def _check_approx_unique_buyers(tables, rows):
    _, exact_rows = tables.sql(
        """SELECT ['product', 'category', NULL, 'all'][grouping(category, product_id) + 1],
            category, product_id, count(*), count(DISTINCT user_id)
        FROM shop_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY ROLLUP (category, product_id)"""
    )
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in exact_rows])
    user_counts = {row[:3]: row[4] for row in exact_rows}
    errors = [
        (abs(row[4] - user_counts[row[:3]]), user_counts[row[:3]]) for row in rows
    ]
    assert all(error <= max(0.15 * n, 4) for error, n in errors)
    assert sum(error > max(0.05 * n, 2) for error, n in errors) <= len(rows) / 100


def _check_approx_latency_percentiles(tables, rows):
    requests = {
        r.request_id: r for r in tables.api_log if r.latency_ms is not None
    }.values()
    hourly_groups = group_rows(
        requests, lambda r: (r.op, r.ts.replace(minute=0, second=0, microsecond=0))
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(group)) for key, group in hourly_groups.items()],
    )
    for op, hour, n, *estimates in rows:
        latencies = sorted(request.latency_ms for request in hourly_groups[op, hour])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank for rank, value in enumerate(latencies, 1) if value == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def _check_validate_documents(tables, rows):
    validated_by_id = {
        message.message_id: message for message in ingest.validate_messages(tables)
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, m.verdict) for key, m in validated_by_id.items()],
    )
    for message_id, _, error in rows:
        assert error in (
            list(filter(None, validated_by_id[message_id].faults)) or [None]
        )


def _check_publish_documents(tables, rows):
    assert_same_rows([row[:5] for row in rows], ingest.published(tables))
    for key_rows in group_rows(rows, lambda row: row[2]).values():
        assert {row[5] for row in key_rows} in ({0}, {1}, {2})


def _as_json(value):
    """Convert a stored question to JSON-compatible values, omitting null fields."""
    if hasattr(value, "__dict__"):
        fields = {name: item for name, item in vars(value).items() if item is not None}
        return {
            name: dict(item) if name == "alternativas" else _as_json(item)
            for name, item in fields.items()
        }
    return [_as_json(item) for item in value] if isinstance(value, list) else value


def _check_export_carts(tables, rows):
    assert_same_rows([row[:4] for row in rows], carts.exports(tables))
    questions = {question.id: question for question in tables.questions}
    for _, status, _, ids, export in rows:
        expected = (
            [_as_json(questions[key]) for key in ids.split(",")]
            if status == 200
            else None
        )
        assert (export and json.loads(export)) == expected


def _drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: _drop_nulls(item) for name, item in value.items() if item is not None
        }
    return [_drop_nulls(item) for item in value] if isinstance(value, list) else value


def _check_serve_current_archive(tables, rows):
    merged = {
        question.id: question for question in tables.questions
    } | ingest.get_latest_documents(tables)
    served = {
        key: q
        for key, q in merged.items()
        if key[:3] not in ("bvz", "bfc", "bfk", "bfe")
    }
    current_tables = Tables(tables.folder)
    current_tables.questions = list(served.values())
    totals = {row[0]: row[2] for row in search.search_totals(current_tables)}
    roles = {("search", query.search_id): query.user_role for query in tables.searches}
    expected = [
        ("search", search_id, rank, 200, score, totals[search_id], key)
        for search_id, rank, key, score, *_ in search.search_questions(current_tables)
    ]
    for request in {r.request_id: r for r in tables.api_log if r.op == "get"}.values():
        status = (
            401
            if request.user_id is None
            else 200 if request.question_id in served else 404
        )
        question_id = request.question_id if status == 200 else None
        expected.append(
            ("get", request.request_id, None, status, None, None, question_id)
        )
        roles["get", request.request_id] = request.user_role
    assert_same_rows([row[:7] for row in rows], expected)

    for row in rows:
        if row[6] is None:
            assert set(row[7:]) == {None}
            continue
        redacted_fields = {"message_id", "tabelas_texto", "extracao", "extrator_versao"}
        redacted_fields |= (
            set() if roles[row[:2]] == "professor" else {"gabarito", "padrao_resposta"}
        )
        fields = _drop_nulls(_as_json(served[row[6]]))
        expected_document = {
            name: value for name, value in fields.items() if name not in redacted_fields
        }
        assert json.loads(row[-1]) == expected_document
        options = expected_document.get("alternativas")
        assert row[7:-1] == (
            *map(
                expected_document.get,
                ["ano", "curso", "anulada", "texto_base", "enunciado"],
            ),
            (
                None
                if options is None
                else "\n".join(options[key] for key in sorted(options))
            ),
            *map(
                expected_document.get,
                ["gabarito", "padrao_resposta", "fonte_metadados"],
            ),
            len(expected_document["midia"]) if "midia" in expected_document else None,
            expected_document["origem"]["pdf"],
        )


def _find_fragment_spans(fragment, text, match_spans):
    """Yield (start, end, match count) for each text span that the fragment correctly highlights."""
    plain_text = re.sub("</?mark>", "", fragment)
    token_spans = search.find_token_spans(text)
    for occurrence in re.finditer(f"(?={re.escape(plain_text)})", text):
        start, end = occurrence.start(), occurrence.start() + len(plain_text)
        relative_spans = [
            (a - start, b - start) for a, b in match_spans if start <= a and b <= end
        ]
        highlighted = plain_text
        for a, b in reversed(relative_spans):
            highlighted = (
                f"{highlighted[:a]}<mark>{highlighted[a:b]}</mark>{highlighted[b:]}"
            )
        splits_token = any(
            a < boundary < b for a, b in token_spans for boundary in (start, end)
        )
        is_valid_length = len(plain_text) <= 300 or (start, end) in token_spans
        if (
            relative_spans
            and highlighted == fragment
            and is_valid_length
            and not splits_token
        ):
            yield start, end, len(relative_spans)


def _check_highlight_fragments(tables, rows):
    expected = {
        (search_id, question.id, name): (
            search.get_field_texts(question)[name],
            match_spans,
        )
        for search_id, question, spans_by_field in search.get_matched_spans(tables)
        for name, match_spans in spans_by_field.items()
    }
    counts = [(*key, len(match_spans)) for key, (_, match_spans) in expected.items()]
    assert_same_rows([row[:4] for row in rows], counts)
    for *key, total_matches, first_fragment, second_fragment in rows:
        text, match_spans = expected[tuple(key)]
        start, end, covered_matches = min(
            _find_fragment_spans(first_fragment, text, match_spans)
        )
        assert len(text) > 220 or (start, end) == (0, len(text))
        assert (second_fragment is None) == (covered_matches == total_matches)
        assert (
            second_fragment is None
            or max(_find_fragment_spans(second_fragment, text, match_spans))[0] >= end
        )


_PROPERTY_CHECKS = {
    "approx_unique_buyers": _check_approx_unique_buyers,
    "approx_latency_percentiles": _check_approx_latency_percentiles,
    "validate_documents": _check_validate_documents,
    "publish_documents": _check_publish_documents,
    "export_carts": _check_export_carts,
    "serve_current_archive": _check_serve_current_archive,
    "highlight_fragments": _check_highlight_fragments,
}

# Queries that produce the same result as another query using a different implementation.
_EQUIVALENT_QUERIES = {
    "stream_cache_hit_rate": "cache_hit_rate",
    "search_stored_index": "search_questions",
    "ingest_extracted_corpus": "extract_exam_corpus",
}


def assert_query_result(name, tables, rows):
    """Assert that the named query returned the expected rows for the given input tables."""
    name = _EQUIVALENT_QUERIES.get(name, name)
    if name in _PROPERTY_CHECKS:
        _PROPERTY_CHECKS[name](tables, rows)
    elif statement := get_equivalent_sql().get(name):
        assert_same_rows(rows, tables.sql(statement)[1])
    else:
        module_name = QUERIES[name].__module__.rpartition(".")[2]
        assert_same_rows(
            rows, getattr(import_module(f"tests.models.{module_name}"), name)(tables)
        )

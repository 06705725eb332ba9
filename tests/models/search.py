"""Reference models for text analysis, full-scan BM25, filters, pagination, facets and highlights."""

import math
import re
import unicodedata
from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.models import ingest
from tests.support.tables import group_rows, get_rules, get_rule_terms

FACETS = {
    "curso": ("curso", 50),
    "area": ("area", 50),
    "ano": ("ano", 30),
    "tipo_questao": ("tipo", 5),
    "componente": ("componente", 5),
    "competencias": ("competencia", 30),
    "objetos_conhecimento": ("objeto", 30),
}


def find_token_spans(text):
    categories = map(unicodedata.category, text)
    mask = "".join(
        "t" if category[0] in "LM" or category == "Nd" else " "
        for category in categories
    )
    return [match.span() for match in re.finditer("t+", mask)]


def _folded(text):
    tokens = (
        unicodedata.normalize("NFD", text[start:end].lower())
        for start, end in find_token_spans(text)
    )
    return [
        "".join(c for c in token if unicodedata.category(c)[0] != "M")
        for token in tokens
    ]


@cache
def _analyze_token(tables, token):
    if not token or token in get_rule_terms(tables, "search_stop"):
        return None
    suffix_starts = [
        pos
        for pos in range(3, len(token))
        if token[pos:] in get_rule_terms(tables, "suffix")
    ]
    return token[: min(suffix_starts, default=len(token))]


def get_field_texts(question):
    names = ("enunciado", "texto_base", "tabelas_texto", "padrao_resposta")
    texts = {name: getattr(question, name) for name in names}
    options = dict(question.alternativas or [])
    texts |= {f"alternativas.{key}": text for key, text in options.items()}
    return {name: text for name, text in texts.items() if text}


def _analyze_fields(tables, questions):
    """Return terms and term frequencies for each question field with at least one term."""
    fields = []
    for question in questions:
        for name, text in get_field_texts(question).items():
            terms = [_analyze_token(tables, token) for token in _folded(text)]
            if counts := Counter(filter(None, terms)):
                field = SimpleNamespace(
                    id=question.id, name=name, terms=terms, counts=counts
                )
                fields.append(field)
    return fields


@cache
def _build_index(tables):
    fields = _analyze_fields(tables, tables.questions)
    by_name = group_rows(fields, lambda field: field.name)
    return SimpleNamespace(
        fields=fields,
        doc_freq=Counter(
            (field.name, term) for field in fields for term in field.counts
        ),
        docs={name: len(group) for name, group in by_name.items()},
        mean={
            name: sum(f.counts.total() for f in group) / len(group)
            for name, group in by_name.items()
        },
    )


def analyze_corpus(tables):
    for field in _build_index(tables).fields:
        yield from (
            (field.id, field.name, pos, term)
            for pos, term in enumerate(field.terms)
            if term
        )


def build_search_index(tables):
    index = _build_index(tables)
    for f in index.fields:
        for term, tf in f.counts.items():
            positions = ",".join(
                str(pos) for pos, other in enumerate(f.terms) if other == term
            )
            statistics = (
                index.doc_freq[f.name, term],
                index.docs[f.name],
                index.mean[f.name],
            )
            yield f.name, term, f.id, tf, positions, f.counts.total(), *statistics


def stream_index_updates(tables):
    latest_docs = {
        question.id: question for question in tables.questions
    } | ingest.get_latest_documents(tables)
    fields = _analyze_fields(tables, latest_docs.values())
    term_counts = [(f.name, *pair) for f in fields for pair in f.counts.items()]
    for key, group in group_rows(term_counts, lambda row: row[:2]).items():
        yield *key, len(group), sum(row[2] for row in group)


@cache
def _clauses(tables, text):
    synonyms = [
        (_folded(rule.term), rule.target)
        for rule in get_rules(tables, "synonym", "target")
    ]
    tokens, phrases = _folded(text or ""), []
    while tokens:
        matches = [
            entry
            for entry in synonyms
            if entry[0] and tokens[: len(entry[0])] == entry[0]
        ]
        query_phrase, group = max(
            matches, key=lambda entry: len(entry[0]), default=(tokens[:1], None)
        )
        phrases += [
            words for words, synonym_group in synonyms if synonym_group == group
        ] or [query_phrase]
        tokens = tokens[len(query_phrase) :]
    clauses = (
        " ".join(_analyze_token(tables, word) or "_" for word in words)
        for words in phrases
    )
    return {clause.strip("_ ") for clause in clauses} - {""}


def expand_synonyms(tables):
    for search in tables.searches:
        for clause in _clauses(tables, search.q):
            yield search.search_id, clause, sum(term != "_" for term in clause.split())


@cache
def _find_matches(tables, text, role):
    """Return (BM25 score, matched positions) for each match, keyed by question id and then field."""
    index, matches = _build_index(tables), {}
    for clause in _clauses(tables, text):
        query_terms = {
            offset: term for offset, term in enumerate(clause.split()) if term != "_"
        }
        for f in index.fields:
            if query_terms[0] not in f.counts or (
                f.name == "padrao_resposta" and role != "professor"
            ):
                continue
            starts = [
                start
                for start in range(len(f.terms) - max(query_terms))
                if all(
                    f.terms[start + offset] == term
                    for offset, term in query_terms.items()
                )
            ]
            if tf := len(starts):
                num_docs, doc_freqs = index.docs[f.name], [
                    index.doc_freq[f.name, t] for t in query_terms.values()
                ]
                idf = sum(
                    math.log(1 + (num_docs - freq + 0.5) / (freq + 0.5))
                    for freq in doc_freqs
                )
                length_norm = 1.2 * (
                    0.25 + 0.75 * f.counts.total() / index.mean[f.name]
                )
                boost = {"enunciado": 3, "texto_base": 1.5}.get(f.name, 1)
                score, positions = matches.setdefault(f.id, {}).get(f.name, (0, set()))
                positions |= {
                    start + offset for start in starts for offset in query_terms
                }
                matches[f.id][f.name] = (
                    score + boost * idf * tf * 2.2 / (tf + length_norm),
                    positions,
                )
    return matches


def _score_questions(tables, search):
    matches = _find_matches(tables, search.q, search.user_role)
    return {
        question_id: max(score for score, _ in fields.values())
        for question_id, fields in matches.items()
    }


def rank_best_field(tables):
    for search in tables.searches:
        yield from (
            (search.search_id, *pair)
            for pair in _score_questions(tables, search).items()
        )


def _get_column_values(question, column):
    value = getattr(question, column)
    return set(value if isinstance(value, list) else [value]) - {None}


def _passes_filters(search, question):
    filters = {column: getattr(search, column) for column in FACETS}
    is_match = all(
        _get_column_values(question, column) & {*values}
        for column, values in filters.items()
        if values
    )
    return is_match and not (question.anulada and search.include_annulled is False)


@cache
def _run_searches(tables):
    """Return each valid search's (rank, question, score) hits and requested page, by search id."""
    results = {}
    for search in tables.searches:
        page_no = 1 if search.page_no is None else search.page_no
        page_size = 10 if search.page_size is None else search.page_size
        if not (
            1 <= page_no <= 1000 and 1 <= page_size <= 50 and len(search.q or "") <= 300
        ):
            continue
        scores = {question.id: 1.0 for question in tables.questions}
        if (search.q or "").strip():
            scores = _score_questions(tables, search)
        filtered = [
            q for q in tables.questions if q.id in scores and _passes_filters(search, q)
        ]
        ranked = sorted((-round(scores[q.id], 6), q.id, q) for q in filtered)
        hits = [(rank, q, scores[q.id]) for rank, (_, _, q) in enumerate(ranked, 1)]
        page = hits[(page_no - 1) * page_size : page_no * page_size]
        results[search.search_id] = SimpleNamespace(
            search=search, hits=hits, size=page_size, page=page
        )
    return results


def search_totals(tables):
    for search in tables.searches:
        if result := _run_searches(tables).get(search.search_id):
            total = len(result.hits)
            yield search.search_id, True, total, math.ceil(total / result.size)
        else:
            yield search.search_id, False, None, None


def search_facets(tables):
    for search_id, result in _run_searches(tables).items():
        for column, (name, limit) in FACETS.items():
            counts = Counter(
                value
                for _, q, _ in result.hits
                for value in _get_column_values(q, column)
            )
            ranked = sorted(
                (-(v if name == "ano" else n), v, n) for v, n in counts.items()
            )
            for rank, (_, value, total) in enumerate(ranked[:limit], 1):
                yield search_id, name, str(value), total, rank


def search_questions(tables):
    for search_id, result in _run_searches(tables).items():
        for rank, q, score in result.page:
            is_teacher = result.search.user_role == "professor"
            restricted_fields = (
                (q.gabarito, q.padrao_resposta) if is_teacher else (None, None)
            )
            yield search_id, rank, q.id, score, q.ano, q.curso, q.enunciado, *restricted_fields


def get_matched_spans(tables):
    """Yield (search_id, question, matched spans by field) for each hit on the returned page."""
    for search_id, result in _run_searches(tables).items():
        matches = _find_matches(tables, result.search.q, result.search.user_role)
        for _, question, _ in result.page:
            spans = {}
            for name, (_, positions) in matches.get(question.id, {}).items():
                token_spans = find_token_spans(get_field_texts(question)[name])
                spans[name] = [token_spans[pos] for pos in sorted(positions)]
            spans.pop("tabelas_texto", None)
            yield search_id, question, spans


def _highlight_words(text, words):
    entities = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
    text, pos, fragments = (text or "").translate(str.maketrans(entities)), 0, []
    while pos < len(text):
        matches = (
            word
            for word in words
            if text[pos : pos + len(word)].lower() == word.lower()
        )
        match_len = max(map(len, matches), default=0)
        fragments.append(
            f"<mark>{text[pos : pos + match_len]}</mark>" if match_len else text[pos]
        )
        pos += match_len or 1
    return "".join(fragments)


def highlight_full_text(tables):
    for search_id, q, spans in get_matched_spans(tables):
        texts = get_field_texts(q)
        words = {
            texts[name][start:end]
            for name in spans
            for start, end in spans[name]
            if end - start > 2
        }
        yield search_id, q.id, _highlight_words(q.enunciado, words), _highlight_words(
            q.texto_base, words
        )

"""Reference Naive Bayes competence classifier, refitted from scratch for each leave-one-out fold."""

import math
import re
import unicodedata
from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.support.tables import group_rows, get_rule_terms


def _tokenize_question(tables, question):
    options = [text for _, text in sorted(question.alternativas or [])]
    text = " ".join(
        filter(None, [question.texto_base, question.enunciado, *options])
    ).lower()
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    words = [word for word in re.split("[^a-z]", unaccented) if len(word) >= 4]
    return [
        word[:7] for word in words if word not in get_rule_terms(tables, "label_stop")
    ]


def classifier_tokens(tables):
    for question in tables.questions:
        tokens = _tokenize_question(tables, question)
        yield question.id, " ".join(tokens), len(tokens)


def _group_by_statement(questions):
    def dedup_key(question):
        return " ".join(re.split(r"\W+", question.enunciado.lower()))[:200]

    return group_rows(questions, dedup_key, lambda question: question.id).values()


def _get_first_label(question):
    return (question.competencias or [None])[0]


@cache
def _build_training_samples(tables):
    general_questions = [
        q for q in tables.questions if (q.ano, q.componente) == (2025, "FG")
    ]
    deduplicated = [
        group[0]
        for group in _group_by_statement(
            q for q in general_questions if _get_first_label(q) is not None
        )
    ]
    return [
        SimpleNamespace(
            id=q.id,
            label=_get_first_label(q),
            code=_get_first_label(q).partition(".")[0],
            tokens=_tokenize_question(tables, q),
        )
        for q in deduplicated
    ]


def _compute_class_stats(samples):
    """Return per-class statistics, ordered by each class's smallest sample ID."""
    vocab_size = len({token for sample in samples for token in sample.tokens})
    return [
        SimpleNamespace(
            code=code,
            label=class_samples[-1].label,
            docs=len(class_samples),
            counts=(
                counts := Counter(
                    token for sample in class_samples for token in sample.tokens
                )
            ),
            size=counts.total(),
            vocabulary=vocab_size,
            prior=math.log(len(class_samples) / len(samples)),
        )
        for code, class_samples in group_rows(
            samples, lambda s: s.code, lambda s: s.id
        ).items()
    ]


def _log_likelihood(stats, token):
    return (
        math.log((stats.counts[token] + 1) / (stats.size + stats.vocabulary))
        if stats.vocabulary
        else 0
    )


def _predict_class(classes, tokens):
    scores = [
        c.prior + math.fsum(_log_likelihood(c, token) for token in tokens)
        for c in classes
    ]
    return next(
        (c, score) for c, score in zip(classes, scores) if score >= max(scores) - 1e-9
    )


def naive_bayes_fit(tables):
    samples = _build_training_samples(tables)
    for stats in _compute_class_stats(samples):
        for token in stats.counts or [None]:
            totals = (stats.size, stats.docs, len(samples), stats.vocabulary)
            yield stats.code, token, stats.counts[
                token
            ], *totals, stats.prior, token and _log_likelihood(stats, token)


def _get_unlabelled_questions(tables):
    general_questions = (q for q in tables.questions if q.componente == "FG")
    return [q for q in general_questions if q.ano != 2025 and not q.competencias]


def naive_bayes_predict(tables):
    if classes := _compute_class_stats(_build_training_samples(tables)):
        for question in _get_unlabelled_questions(tables):
            predicted_class, score = _predict_class(
                classes, _tokenize_question(tables, question)
            )
            yield question.id, predicted_class.code, score


def leave_one_out(tables):
    samples = _build_training_samples(tables)
    predictions = {}
    for sample in samples:
        classes = _compute_class_stats(
            [other for other in samples if other is not sample]
        )
        predictions[sample.id] = (
            _predict_class(classes, sample.tokens)[0].code if classes else None
        )
    num_correct = sum(predictions[sample.id] == sample.code for sample in samples)
    majority_class_size = max(
        (c.docs for c in _compute_class_stats(samples)), default=0
    )
    for s in samples:
        yield s.id, s.code, predictions[s.id], num_correct / len(
            samples
        ), majority_class_size / len(samples)


def backfill_competences(tables):
    inferred = {}
    if len(_build_training_samples(tables)) >= 10:
        classes = _compute_class_stats(_build_training_samples(tables))
        for group in _group_by_statement(_get_unlabelled_questions(tables)):
            label = _predict_class(classes, _tokenize_question(tables, group[0]))[
                0
            ].label
            inferred |= {question.id: (label, "inferido", True) for question in group}
    for q in tables.questions:
        yield q.id, q.ano, *inferred.get(
            q.id, (_get_first_label(q), q.fonte_metadados, False)
        )


def classification_report(tables):
    cv_results = list(leave_one_out(tables))
    metrics = (len(cv_results), *(cv_results[0][-2:] if cv_results else (None, None)))
    inferred_by_year = Counter(
        year for _, year, *_, is_inferred in backfill_competences(tables) if is_inferred
    )
    return [
        (year, inferred_by_year[year], *metrics) for year in inferred_by_year or [None]
    ]

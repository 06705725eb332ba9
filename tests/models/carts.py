"""Reference models for cart queries, built by replaying operations in order."""

from datetime import timedelta
from functools import cache
from types import SimpleNamespace

CART_TTL = timedelta(hours=24)


def _expire_cart(cart, now):
    if cart.renewed and now - cart.renewed >= CART_TTL:
        cart.items.clear()


@cache
def _replay_operations(tables):
    """Replay the API log and return each operation's outcome and each user's final cart."""
    question_ids = {question.id for question in tables.questions}
    requests = {request.request_id: request for request in tables.api_log}.values()
    carts, outcomes = {}, []
    for r in sorted(requests, key=lambda request: (request.ts, request.request_id)):
        if r.user_id is None or r.op not in ("add", "remove", "clear"):
            continue
        cart = carts.setdefault(r.user_id, SimpleNamespace(items={}, renewed=None))
        cart.is_teacher = r.user_role == "professor"
        _expire_cart(cart, r.ts)
        match r.op, r.question_id in question_ids, r.question_id in cart.items:
            case "add", True, False:
                status, cart.items[r.question_id], cart.renewed = 201, r.ts, r.ts
            case "add", True, True:
                status = 409
            case "remove", _, True:
                status = 204
                del cart.items[r.question_id]
            case "clear", _, _:
                status, cart.items = 204, {}
            case _:
                status = 404
        outcomes.append((r.request_id, r.user_id, r.op, status, len(cart.items)))
    max_ts = max((request.ts for request in requests), default=None)
    for cart in carts.values():
        _expire_cart(cart, max_ts)
    return outcomes, carts


def cart_operation_status(tables):
    return _replay_operations(tables)[0]


def _iter_cart_items(tables):
    questions = {question.id: question for question in tables.questions}
    for user_id, cart in _replay_operations(tables)[1].items():
        for position, question_id in enumerate(cart.items, 1):
            yield user_id, cart, position, questions[question_id]


def stream_cart_state(tables):
    return [
        (user_id, q.id, position, cart.items[q.id])
        for user_id, cart, position, q in _iter_cart_items(tables)
    ]


def cart_contents(tables):
    for user_id, cart, position, q in _iter_cart_items(tables):
        restricted_fields = (
            (q.gabarito, q.padrao_resposta) if cart.is_teacher else (None, None)
        )
        yield user_id, position, q.id, q.curso, q.enunciado, *restricted_fields, len(
            cart.items
        )


def mock_exam_sheet(tables):
    for user_id, cart, position, q in _iter_cart_items(tables):
        if cart.is_teacher:
            options = "\n".join(map(") ".join, sorted(q.alternativas or [])))
            answer = "ANULADA" if q.anulada else q.gabarito or "discursiva"
            passage = (q.texto_base or "")[:1500]
            text_fields = (passage, q.enunciado, options, answer)
            yield user_id, position, q.curso, q.ano, q.componente, *text_fields


def exports(tables):
    """Yield the export_carts rows without the JSON column, whose formatting is unspecified."""
    for user_id, cart in _replay_operations(tables)[1].items():
        if cart.is_teacher and cart.items:
            yield user_id, 200, len(cart.items), ",".join(cart.items)
        else:
            yield user_id, 404 if cart.is_teacher else 403, 0, None

"""Reference models for message validation, routing and ingestion."""

from functools import cache
from types import SimpleNamespace

from tests.models.shop import parse_json_object, parse_strict_json
from tests.support.tables import group_rows


def _string_validator(*allowed):
    def validate(value, path):
        return [] if type(value) is str and value in (allowed or [value]) else [path]

    return validate


def _validate_nullable_string(value, path):
    return [] if value is None else _string_validator()(value, path)


def _validate_integer(value, path):
    is_integer = type(value) in (int, float) and value % 1 == 0
    return [] if is_integer and -(2**31) <= value < 2**31 else [path]


def _validate_boolean(value, path):
    return [] if type(value) is bool else [path]


def _list_validator(item_validator):
    def validate(value, path):
        if type(value) is not list:
            return [path]
        return [error for item in value for error in item_validator(item, path)]

    return validate


def _object_validator(required, optional, closed=False):
    def validate(value, path):
        if type(value) is not dict:
            return [path]
        validators = required | optional
        prefix = f"{path}." if path else ""
        errors = [prefix + name for name in required if name not in value]
        errors += [prefix + name for name in value if closed and name not in validators]
        for name in validators.keys() & value.keys():
            errors += validators[name](value[name], prefix + name)
        return errors

    validate.names = {*required, *optional}
    return validate


MEDIA_SCHEMA = _object_validator(
    {
        "pagina": _validate_integer,
        "tipo": _string_validator("imagem", "diagrama_ou_tabela", "tabela"),
        "conversao": _string_validator("pendente", "latex", "mermaid", "markdown"),
    },
    {"conteudo": _validate_nullable_string},
)
ORIGIN_SCHEMA = _object_validator(
    {
        "pdf": _string_validator(),
        "pagina_inicio": _validate_integer,
        "pagina_fim": _validate_integer,
    },
    dict.fromkeys(["pdf_gabarito", "pdf_padrao_resposta"], _validate_nullable_string),
)
DOCUMENT_SCHEMA = _object_validator(
    {
        **dict.fromkeys(["id", "area", "curso", "enunciado"], _string_validator()),
        **dict.fromkeys(["ano", "numero"], _validate_integer),
        "componente": _string_validator("FG", "CE"),
        "tipo_questao": _string_validator("objetiva", "discursiva"),
        "anulada": _validate_boolean,
        "origem": ORIGIN_SCHEMA,
    },
    {
        **dict.fromkeys(
            ["grau", "texto_base", "tabelas_texto", "extrator_versao"],
            _string_validator(),
        ),
        **dict.fromkeys(["gabarito", "padrao_resposta"], _validate_nullable_string),
        **dict.fromkeys(
            ["objetos_conhecimento", "competencias", "habilidades"],
            _list_validator(_string_validator()),
        ),
        "alternativas": _object_validator(
            {}, dict.fromkeys("ABCDE", _string_validator()), closed=True
        ),
        "tem_midia_nao_textual": _validate_boolean,
        "midia": _list_validator(MEDIA_SCHEMA),
        "fonte_metadados": _string_validator("oficial", "inferido", "ausente"),
        "extracao": _string_validator("texto", "ocr"),
    },
)


def _get_distinct_messages(tables, topic):
    return {m.message_id: m for m in tables.question_feed if m.topic == topic}.values()


def _find_unknown_fields(document):
    paths = set(document) - DOCUMENT_SCHEMA.names - {"texto_completo"}
    paths |= {
        f"origem.{name}" for name in set(document["origem"]) - ORIGIN_SCHEMA.names
    }
    media = document.get("midia", [])
    return paths | {
        f"midia.{name}" for item in media for name in set(item) - MEDIA_SCHEMA.names
    }


@cache
def validate_messages(tables):
    """Deduplicate and validate the messages on the questions topic.

    Each result has `verdict` (validation status), `faults` (invalid field paths), `unknown`
    (unknown field paths), `refusal` (rejection reason or None) and, if it parses, `document`.
    """
    validated = []
    for message in _get_distinct_messages(tables, "questions"):
        result = SimpleNamespace(**vars(message), faults=[], unknown=set())
        try:
            result.document = parse_strict_json(result.payload)
        except ValueError:
            result.verdict = "json_malformado"
        else:
            result.faults = DOCUMENT_SCHEMA(result.document, "")
            result.verdict = "esquema_invalido" if result.faults else "valid"
        result.refusal = result.verdict
        if result.verdict == "valid":
            result.unknown = _find_unknown_fields(result.document)
            result.refusal = "es_recusou" if result.unknown else None
        validated.append(result)
    return sorted(validated, key=lambda result: result.message_id)


def reject_unknown_fields(tables):
    for m in validate_messages(tables):
        yield from ((m.message_id, path, m.document["id"]) for path in m.unknown)


def _get_string_field(payload, name, default):
    value = (parse_json_object(payload) or {}).get(name)
    return value if type(value) is str else default


def dead_letters(tables):
    for m in validate_messages(tables):
        if m.refusal:
            yield m.message_id, m.msg_key, m.payload, m.refusal, "consumidor"
    for m in _get_distinct_messages(tables, "rejects"):
        reason = _get_string_field(m.payload, "motivo", "json_malformado")
        yield m.message_id, m.msg_key, m.payload, reason, "extrator"


def published(tables):
    """Yield the expected publish_documents rows, omitting the partition as it is unspecified."""
    routes = [
        (
            (m, "questions", None, None)
            if m.verdict == "valid"
            else (m, "dead_letters", m.verdict, "questoes.jsonl")
        )
        for m in validate_messages(tables)
    ]
    routes += [
        (
            m,
            "dead_letters",
            _get_string_field(m.payload, "motivo", "json_malformado"),
            "extrator",
        )
        for m in _get_distinct_messages(tables, "rejects")
    ]
    for m, destination, reason, origin in routes:
        if (m.payload or "").strip():
            key = _get_string_field(m.payload, "id", f"linha-{m.message_id}")
            yield m.message_id, destination, key, reason, origin


def get_latest_documents(tables):
    """Return the latest accepted document for each id, shaped like a `questions` row."""
    latest = {}
    for m in validate_messages(tables):
        if not m.refusal:
            fields = {name: m.document.get(name) for name in DOCUMENT_SCHEMA.names}
            latest[fields["id"]] = SimpleNamespace(**fields, message_id=m.message_id)
    return latest


def stream_ingest_documents(tables):
    for doc in get_latest_documents(tables).values():
        text_fields = (doc.texto_base, doc.enunciado, doc.gabarito, doc.extrator_versao)
        yield doc.id, doc.message_id, int(
            doc.ano
        ), doc.curso, doc.grau, doc.anulada, *text_fields


def upsert_documents(tables):
    existing = {q.id: q for q in tables.questions}
    updates = get_latest_documents(tables)
    for doc in (existing | updates).values():
        outcome = (
            "kept"
            if doc.id not in updates
            else "replaced" if doc.id in existing else "inserted"
        )
        fields = (
            doc.curso,
            doc.grau,
            doc.anulada,
            doc.enunciado,
            doc.fonte_metadados,
            doc.extrator_versao,
        )
        yield doc.id, outcome, getattr(doc, "message_id", None), int(doc.ano), *fields


def stream_ingest_counters(tables):
    rejection_reasons = {m.message_id: m.refusal for m in validate_messages(tables)}
    deliveries = [m for m in tables.question_feed if m.topic == "questions"]
    rows = []
    for partition, group in group_rows(deliveries, lambda m: m.partition_no).items():
        rejected = sum(bool(rejection_reasons[m.message_id]) for m in group)
        rows.append(
            (
                partition,
                len(group) - rejected,
                rejected,
                max(m.offset_no for m in group) + 1,
            )
        )
    return [*rows, (None, *(sum(row[i] for row in rows) for i in (1, 2, 3)))]


def migrate_during_ingest(tables):
    timestamps = [m.sent_at for m in validate_messages(tables)]
    cutover = timestamps and min(timestamps) + (max(timestamps) - min(timestamps)) / 2
    pre_cutover = (
        m for m in validate_messages(tables) if not m.refusal and m.sent_at <= cutover
    )
    old_index = {q.id: None for q in tables.questions} | {
        m.document["id"]: m.message_id for m in pre_cutover
    }
    for doc in (
        {q.id: q for q in tables.questions} | get_latest_documents(tables)
    ).values():
        options = [text for _, text in sorted(dict(doc.alternativas or []).items())]
        full_text = " ".join(
            filter(None, [doc.texto_base, doc.enunciado, *options, doc.tabelas_texto])
        )
        fields = (
            int(doc.ano),
            doc.curso,
            doc.enunciado,
            doc.padrao_resposta,
            full_text,
        )
        yield doc.id, getattr(
            doc, "message_id", None
        ), doc.id in old_index, old_index.get(doc.id), *fields


def ingest_metrics(tables):
    messages = validate_messages(tables)
    batches = sorted(
        (
            max(m.sent_at for m in group),
            *key,
            sum(not m.refusal for m in group),
            len(group),
        )
        for key, group in group_rows(
            messages, lambda m: (m.partition_no, m.offset_no // 100)
        ).items()
    )
    for position, (closed_at, partition, batch_no, stored, batch_size) in enumerate(
        batches, 1
    ):
        total_stored, total_processed = (
            sum(batch[i] for batch in batches[:position]) for i in (3, 4)
        )
        seconds = (closed_at - min(m.sent_at for m in messages)).total_seconds()
        totals = (
            total_stored,
            total_processed - total_stored,
            total_stored / seconds if seconds else 0.0,
        )
        yield partition, batch_no, closed_at, stored, batch_size - stored, *totals

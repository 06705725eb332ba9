"""Validate JSON payloads against the document schema in the JVM, parsing each payload once."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from folioflow.functions.json_values import NUMBER_KINDS, json_kind, parse_json_value
from folioflow.functions.values import bind, typed_literal, find_first
from folioflow.operators.frames import evaluate_once
from folioflow.sources.document_schema import (
    CATCH_ALL_FIELD,
    DOCUMENT_SCHEMA,
    FieldSchema,
)

VALID = "valid"
MALFORMED = "json_malformado"
INVALID = "esquema_invalido"

_OBJECT = "MAP<STRING, VARIANT>"
_LIST = "ARRAY<VARIANT>"
_RULES = "MAP<STRING, STRUCT<kinds: ARRAY<STRING>, allowed: ARRAY<STRING>>>"
_ABSENT = "ABSENT"


def _child(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def _iter_schema_rules(
    schema: FieldSchema, path: str = ""
) -> Iterator[tuple[str, dict]]:
    """Yield each field path with its allowed JSON types and string values."""
    kinds = {schema.kind: True, "VOID": schema.nullable, _ABSENT: not schema.required}
    yield path, {
        "kinds": [kind for kind in kinds if kinds[kind]],
        "allowed": schema.allowed or None,
    }
    children = schema.members or dict.fromkeys(schema.keys, schema.element)
    for name, child in children.items():
        yield from _iter_schema_rules(child, _child(path, name))
    if schema.kind == "ARRAY":
        yield from _iter_schema_rules(schema.element, f"{path}[]")


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _path_entry(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _nested_path_entries(value: Column, schema: FieldSchema, path: str) -> Column:
    """Return the nested (path, value) entries to validate, or null if `value` is not a container.

    A declared field that is missing is listed with a null value.
    """
    prefix = lit(_child(path, ""))
    if schema.keys:
        entries = map_entries(value.try_cast(_OBJECT))
        return transform(
            entries, lambda e: _path_entry(concat(prefix, e["key"]), e["value"])
        )
    if schema.element:
        elements = value.try_cast(_LIST)
        return _flatten_non_null(
            transform(elements, lambda e: _path_entries(e, schema.element, f"{path}[]"))
        )

    def collect_field_entries(fields: Column) -> Column:
        field_names = typed_literal(list(schema.members), "ARRAY<STRING>")
        direct_entries = transform(
            field_names, lambda name: _path_entry(concat(prefix, name), fields[name])
        )
        nested_entries = (
            _nested_path_entries(fields[name], field_schema, _child(path, name))
            for name, field_schema in schema.members.items()
            if field_schema.is_container
        )
        return when(
            fields.isNotNull(),
            _flatten_non_null(array(direct_entries, *nested_entries)),
        )

    return bind(value.try_cast(_OBJECT), collect_field_entries)


def _path_entries(value: Column, schema: FieldSchema, path: str = "") -> Column:
    root_entry = array(_path_entry(lit(path), value))
    return (
        _flatten_non_null(array(root_entry, _nested_path_entries(value, schema, path)))
        if schema.is_container
        else root_entry
    )


def _first_invalid_path(document: Column) -> Column:
    """Return the path of the first schema violation; an empty path means the document root."""
    rules = typed_literal(dict(_iter_schema_rules(DOCUMENT_SCHEMA)), _RULES)

    def violates_rule(entry: Column) -> Column:
        value, rule = entry["value"], rules[entry["path"]]
        is_integer = value.try_cast("int") == value.try_cast("double")
        kind = bind(
            coalesce(json_kind(value), lit(_ABSENT)),
            lambda raw_kind: when(
                raw_kind.isin(*NUMBER_KINDS) & is_integer, "INT"
            ).otherwise(raw_kind),
        )
        has_valid_kind = array_contains(rule["kinds"], kind).eqNullSafe(True)
        has_disallowed_value = array_contains(
            rule["allowed"], value.try_cast("string")
        ).eqNullSafe(False)
        return ~has_valid_kind | has_disallowed_value

    return find_first(_path_entries(document, DOCUMENT_SCHEMA), violates_rule)["path"]


def _unknown_field_paths(value: Column, schema: FieldSchema, path: str = "") -> Column:
    """Return the paths of fields not declared in the schema, without array indices."""
    if schema.element:
        elements = value.try_cast(_LIST)
        return _flatten_non_null(
            transform(elements, lambda e: _unknown_field_paths(e, schema.element, path))
        )

    def collect_unknown_paths(fields: Column) -> Column:
        unknown_names = array_except(
            map_keys(fields), typed_literal(list(schema.members), "ARRAY<STRING>")
        )
        direct_paths = transform(
            unknown_names, lambda name: concat(lit(_child(path, "")), name)
        )
        nested_paths = (
            _unknown_field_paths(fields[name], field_schema, _child(path, name))
            for name, field_schema in schema.members.items()
            if (field_schema.element or field_schema).members
        )
        return _flatten_non_null(array(direct_paths, *nested_paths))

    return bind(value.try_cast(_OBJECT), collect_unknown_paths)


def validate_documents(messages: DataFrame) -> DataFrame:
    """Validate the JSON in `payload`. Supports streaming DataFrames. Adds four columns:

    - `verdict`: valid, malformed JSON, or JSON that violates the document schema;
    - `fault`: the path of an invalid field, such as 'midia.tipo';
    - `unknown_fields`: fields outside the schema, which pass validation but which a store rejects;
    - `document`: the typed document, if the payload is valid.
    """
    parsed = col("parsed")
    validated = evaluate_once(
        evaluate_once(messages, parsed=parse_json_value("payload")),
        fault=_first_invalid_path(parsed),
        unknown_fields=array_except(
            _unknown_field_paths(parsed, DOCUMENT_SCHEMA), array(lit(CATCH_ALL_FIELD))
        ),
    )
    verdict = (
        when(parsed.isNull(), MALFORMED).when(isnull("fault"), VALID).otherwise(INVALID)
    )
    return validated.select(
        *messages.columns,
        verdict.alias("verdict"),
        expr("nullif(replace(fault, '[]', ''), '') AS fault"),
        "unknown_fields",
        when(isnull("fault"), parsed.try_cast(DOCUMENT_SCHEMA.spark_type)).alias(
            "document"
        ),
    )


def verdicts(messages: DataFrame) -> DataFrame:
    """Return each message's `verdict` and `fault`, deduplicating last to avoid shuffling payloads."""
    return (
        validate_documents(messages).select("message_id", "verdict", "fault").distinct()
    )


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Return one row per unknown field of each otherwise valid message."""
    return (
        validate_documents(messages)
        .where((col("verdict") == VALID) & (size("unknown_fields") > 0))
        .selectExpr(
            "message_id", "explode(unknown_fields) AS field_path", "document.id"
        )
        .distinct()
    )

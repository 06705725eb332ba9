"""Strict JSON parsing.

Spark's parsers ignore anything after the first value, and a type mismatch in one field can null
out the others. These expressions reject trailing content and validate each field independently.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.values import bind

NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE")

# JSON value kinds accepted for each Spark type. STRING accepts any kind.
_JSON_KINDS_BY_TYPE = {
    "BIGINT": ("BIGINT",),
    "DOUBLE": NUMBER_KINDS,
    "BOOLEAN": ("BOOLEAN",),
}

# Without these options the parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def _seal(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: ColumnOrName) -> Column:
    """Build a JSON object whose `pair` array contains the input followed by its checksum.

    The checksum parses as the second element only if the input is exactly one JSON value. The
    input cannot forge it, since it would have to contain its own hash.
    """
    return concat(lit('{"pair":['), text, lit(',{"_seal":'), _seal(text), lit("}]}"))


def parse_json_value(text: ColumnOrName) -> Column:
    """Parse a single JSON value as a variant. Return null for malformed JSON or duplicate keys."""
    return bind(
        from_json(_wrap_with_checksum(text), "pair VARIANT", _STRICT_JSON_OPTIONS)[
            "pair"
        ],
        lambda pair: when(
            try_variant_get(pair, "$[1]._seal", "bigint") == xxhash64(text),
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def json_kind(value: ColumnOrName) -> Column:
    """Return a variant's kind: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null) or one of `NUMBER_KINDS`."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def _parse_json_object(text: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse fields into a struct, or return null unless the input is one object matching the schema."""
    fields_ddl = "".join(
        f"`{name}`: {data_type}, " for name, data_type in field_types.items()
    )
    schema = f"pair ARRAY<STRUCT<{fields_ddl}_seal: STRING>>, failure STRING"

    def validate_and_unwrap(parsed: Column) -> Column:
        value, checksum = (get(parsed["pair"], index) for index in (0, 1))
        is_valid = parsed["failure"].isNull() & (checksum["_seal"] == _seal(text))
        return when(is_valid, value.dropFields("_seal"))

    return bind(
        from_json(_wrap_with_checksum(text), schema, _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )


def parse_json_record(text: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct of STRING, BIGINT, DOUBLE or BOOLEAN fields.

    Return null unless the input is exactly one JSON object. A field with a type mismatch becomes
    null without affecting the others. Only those records are reparsed via the slower variant path.
    """

    def cast_field(value: Column, data_type: str) -> Column:
        is_compatible = (
            json_kind(value).isin(*_JSON_KINDS_BY_TYPE[data_type])
            if data_type != "STRING"
            else lit(True)
        )
        return when(is_compatible, value.try_cast(data_type))

    def cast_record(record: Column) -> Column:
        fields = (
            cast_field(record[name], data_type).alias(name)
            for name, data_type in field_types.items()
        )
        return when(record.isNotNull(), struct(*fields))

    variant_record = _parse_json_object(text, dict.fromkeys(field_types, "VARIANT"))
    return coalesce(
        _parse_json_object(text, field_types), bind(variant_record, cast_record)
    )


def extract_json_string(text: ColumnOrName, field_name: str) -> Column:
    """Extract a string field from a single JSON object. Return null for any other input or type."""
    return bind(
        _parse_json_object(text, {field_name: "VARIANT"})[field_name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )

"""HTML anchor extraction, entity decoding and escaping."""

import html
import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)
from pyspark.sql.types import StringType

from folioflow.functions import ColumnOrName
from folioflow.functions.values import as_column

# All quantifiers are possessive or lazy to avoid stack overflows on long pages.
_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
_HIDDEN = (
    r"<!--.*?(?:-->|\z)"
    rf"|<script{_NAME_END}.*?(?:</script{_NAME_END}[^>]*+>|\z)"
    rf"|<style{_NAME_END}.*?(?:</style{_NAME_END}[^>]*+>|\z)"
)
_MARKUP = rf"{_HIDDEN}|</?[a-z]{_TAG_REST}|<[!?][^>]*+>"
_ANCHOR = (
    rf"<a{_NAME_END}{_TAG_REST}(?:[^<]++|(?!</?a{_NAME_END})(?:{_MARKUP}|<))*+(?=</a)"
)
_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:{_VALUE}))?+"
_HREF = rf"^<a(?:[\s/]++|(?!href\s*+=){_ATTRIBUTE})*+href\s*+=\s*+({_VALUE})"

_NAMED_ENTITY = re.compile(r"&([A-Za-z][A-Za-z0-9]*[;=]?)")

# HTML special characters and their entities. '&' must come first to avoid double escaping.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def anchors(page: ColumnOrName) -> Column:
    """Extract the HTML of each closed anchor, excluding its end tag, in document order.

    Other markup is also matched and then discarded, so that anchors inside comments, scripts,
    styles or attribute values are skipped.
    """
    matches = regexp_extract_all(page, lit(f"(?is)(?=<)(?:({_ANCHOR})|{_MARKUP})"), 1)
    return array_remove(matches, "")


def extract_href(anchor: ColumnOrName) -> Column:
    """Return an anchor's raw href without quotes, or an empty string if it has none."""
    raw_href = regexp_extract(anchor, f"(?is){_HREF}", 1)
    return regexp_replace(raw_href, r"""(?s)^(["'])(.*)\1\z""", "$2")


def strip_tags(markup: ColumnOrName) -> Column:
    """Remove HTML markup without decoding entities."""
    return regexp_replace(markup, f"(?is){_MARKUP}", "")


@arrow_udf(StringType())
def decode_text(texts: pa.Array) -> pa.Array:
    """Decode HTML entities. This is a UDF because Spark has no built-in equivalent."""
    return pa.array(
        [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
    )


@arrow_udf(StringType())
def decode_attribute(values: pa.Array) -> pa.Array:
    """Decode entities in attributes as browsers do, preserving query strings like '?a=1&copy=2'."""

    def escape_non_entity(match: re.Match) -> str:
        return match[0] if match[1] in html.entities.html5 else f"&amp;{match[1]}"

    return pa.array(
        [
            text and html.unescape(_NAMED_ENTITY.sub(escape_non_entity, text))
            for text in values.to_pylist()
        ],
        pa.string(),
    )


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters."""
    escaped = as_column(text)
    for character, entity in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped

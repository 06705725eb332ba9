"""Unicode-aware text expressions.

Spark's `trim` and Java's character classes are ASCII-only by default. These functions always use
the Unicode definitions of whitespace, letters and digits.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.values import bind

# Characters with the Unicode White_Space property.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Spark has no Unicode normalization function, but bundles ICU for collation support.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def regex(pattern: str, ignore_case: bool = False) -> str:
    """Add Java regex flags for Unicode character classes and newline-only line endings."""
    return f"(?Udi){pattern}" if ignore_case else f"(?Ud){pattern}"


def any_of(literals: Iterable[str]) -> str:
    """Build a regex matching any literal, preferring the longest. An empty list never matches.

    Common prefixes share a branch, as in a trie, which is much faster than trying each literal.
    """
    sorted_literals = sorted(set(literals), reverse=True)
    if len(sorted_literals) < 2:
        return re.escape(sorted_literals[0]) if sorted_literals else "(?!)"
    prefix = commonprefix(sorted_literals)
    suffixes = (literal.removeprefix(prefix) for literal in sorted_literals)
    branches = (
        any_of(group) for _, group in groupby(suffixes, key=lambda suffix: suffix[:1])
    )
    return f"{re.escape(prefix)}(?:{'|'.join(branches)})"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_space(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(regexp_replace(text, regex(r"\s+"), " "))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return rlike(text, lit(regex(r"\S")))


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first newline."""
    return substring_index(text, "\n", 1)


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character, leaving the rest unchanged."""
    return overlay(text, upper(substring(text, 1, 1)), 1, 1)


def count_characters(text: ColumnOrName, character_class: str) -> Column:
    """Count the code points matching a regex character class, given without its outer brackets."""
    return length(regexp_replace(text, regex(f"[^[{character_class}]]+"), ""))


def parse_int(digits: ColumnOrName) -> Column:
    """Parse decimal digits from any Unicode script as an INT. Return null on overflow."""
    unicode_digits = _decimal_digits()
    ascii_digits = "".join(str(int(digit)) for digit in unicode_digits)
    return translate(digits, unicode_digits, ascii_digits).try_cast("int")


@cache
def _decimal_digits() -> str:
    return "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))


def decompose(text: ColumnOrName, compatibility: bool = False) -> Column:
    """Normalize to Unicode NFD, or NFKD if `compatibility` is set. Null becomes an empty string."""

    def normalize(value: Column) -> Column:
        args = (lit(_ICU_NORMALIZER), lit("decompose"), value, lit(compatibility))
        is_ascii = octet_length(value) == length(value)
        return when(is_ascii, value).otherwise(java_method(*args))

    return bind(coalesce(text, lit("")), normalize)


def find_matching_positions(texts: ColumnOrName, pattern: str) -> Column:
    """Return the 1-based positions of the array elements that contain a match for the pattern."""
    return array_compact(
        transform(texts, lambda text, index: when(text.rlike(pattern), index + 1))
    )

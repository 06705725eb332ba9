"""Normalization, slugs and display formatting for file and course names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.text import any_of, capitalize_first, decompose

# Portuguese articles and prepositions, omitted from slugs and kept lowercase in titles.
STOP_WORDS = ("de", "da", "do", "das", "dos", "e", "em", "a", "o", "para")


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to single-spaced lowercase ASCII words and strip any '.pdf' extension."""
    decomposed = decompose(lower(name), compatibility=True)
    ascii_only = regexp_replace(decomposed, r"[^\x00-\x7F]+", "")
    return trim(regexp_replace(ascii_only, r"(?:\.pdf\z|[_\-.\s])++", " "))


def slug_words(normalized_name: ColumnOrName) -> Column:
    """Split a normalized name into words, excluding stop words."""
    word_pattern = f"(?<![^ ])(?!{any_of(STOP_WORDS)}(?![^ ]))[^ ]+"
    return regexp_extract_all(normalized_name, lit(word_pattern), 0)


def slug(normalized_name: ColumnOrName) -> Column:
    """Build a hyphen-separated slug from a normalized name."""
    return array_join(slug_words(normalized_name), "-")


def title_case(name: ColumnOrName) -> Column:
    """Title-case a single-spaced name, keeping stop words lowercase unless they come first."""
    stop_word_pattern = rf"^{any_of(STOP_WORDS)}\z"
    words = transform(
        split(lower(name), " "),
        lambda word, index: when(
            (index > 0) & word.rlike(stop_word_pattern), word
        ).otherwise(capitalize_first(word)),
    )
    return array_join(words, " ")

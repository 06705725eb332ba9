"""Derive file metadata from paths in the download folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    regexp_replace,
    sort_array,
    transform,
    try_element_at,
    when,
)

from folioflow.functions.names import file_name, normalize_name, slug, slug_words
from folioflow.functions.text import any_of, regex
from folioflow.functions.values import typed_literal
from folioflow.sources.rules import TextRules

BOOKLET = "booklet"
KEY = "key"
RUBRIC = "rubric"
MATRIX = "matrix"
SKIPPED = "skipped"

# The year whose exams come in several shuffled booklets, with a matrix of official metadata.
MATRIX_YEAR = 2025

# Download folder layout, and file name patterns for MATRIX_YEAR's first booklets and matrices.
_SOURCE_PATH = r"^[0-9]{4}/(?:prova|gabarito|padrao)/[^/]*\.pdf\z"
_FIRST_BOOKLET = regex(r"_pv(?:_1)?\.pdf\z", ignore_case=True)
_MATRIX_MARK = "_MP_"


def select_source_files(files: DataFrame, matrix_year: int = MATRIX_YEAR) -> DataFrame:
    """Select the PDFs stored as year/folder/name, adding ano (year), folder, name and file_role."""
    folder, name = col("folder"), col("name")
    role = (
        when(folder == "gabarito", KEY)
        .when(folder == "padrao", RUBRIC)
        .when((col("ano") != matrix_year) | name.rlike(_FIRST_BOOKLET), BOOKLET)
        .when(name.contains(_MATRIX_MARK), MATRIX)
        .otherwise(SKIPPED)
    )
    return (
        files.where(col("path").rlike(_SOURCE_PATH))
        .selectExpr(
            "file_id",
            "path",
            "try_cast(split_part(path, '/', 1) AS INT) AS ano",
            "split_part(path, '/', 2) AS folder",
            "split_part(path, '/', 3) AS name",
        )
        .withColumn("file_role", role)
    )


def with_normalized_name(files: DataFrame) -> DataFrame:
    """Add `norm`, the case-folded file name without accents, separators or extension."""
    return files.withColumn("norm", normalize_name(file_name("path")))


def pairing_tokens(name_col: str, rules: TextRules) -> Column:
    """Return the sorted, distinct tokens that identify the course in a normalized file name.

    Removes years and file-type words, expands abbreviations and strips plural suffixes, so that a
    booklet and its answer key produce the same tokens.
    """
    stop_word_pattern = rf"^(?:20\d\d|{any_of(rules.file_words)})\z"
    abbreviation_map = typed_literal(rules.abbreviations, "MAP<STRING, STRING>")
    tokens = F.filter(slug_words(name_col), lambda word: ~word.rlike(stop_word_pattern))
    expanded = transform(
        tokens, lambda word: coalesce(try_element_at(abbreviation_map, word), word)
    )
    singular = transform(
        expanded, lambda word: regexp_replace(word, r"^(?=.{5})(.*?)s+\z", "$1")
    )
    return sort_array(array_distinct(singular))


def build_name_join_keys(files: DataFrame, rules: TextRules) -> DataFrame:
    """Build the join keys for each file name: norm, slug and pair_tokens."""
    return with_normalized_name(files).select(
        "file_id",
        "norm",
        slug("norm").alias("slug"),
        array_join(pairing_tokens("norm", rules), " ").alias("pair_tokens"),
    )

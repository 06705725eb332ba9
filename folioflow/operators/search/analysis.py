"""Text analysis that converts both documents and queries to search terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    trim,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.text import any_of, decompose
from folioflow.sources.document_schema import OPTION_LETTERS
from folioflow.sources.rules import TextRules

RUBRIC_FIELD = "padrao_resposta"
TABLES_FIELD = "tabelas_texto"
SEARCHABLE_FIELDS = (
    "enunciado",
    "texto_base",
    TABLES_FIELD,
    RUBRIC_FIELD,
    *(f"alternativas.{letter}" for letter in OPTION_LETTERS),
)
TEXT_COLUMNS = tuple(
    dict.fromkeys(field.partition(".")[0] for field in SEARCHABLE_FIELDS)
)

_TOKEN_CHARACTERS = r"\p{L}\p{M}\p{Nd}"
TOKEN = f"[{_TOKEN_CHARACTERS}]+"


def normalize_tokens(text: ColumnOrName) -> Column:
    """Return the text's tokens lowercased, stripped of accents and separated by single spaces."""
    tokens = trim(regexp_replace(text, f"[^{_TOKEN_CHARACTERS}]+", " "))
    return regexp_replace(decompose(lower(tokens)), r"\p{M}+", "")


def reduce_to_terms(normalized_text: ColumnOrName, rules: TextRules) -> Column:
    """Stem normalized tokens and replace stop words with empty terms; a space follows each term.

    Stemming strips the longest suffix that leaves at least three characters. Reversing the text
    turns suffixes into prefixes, so a single longest-first regex pass handles the whole text.
    """
    stop_word_pattern, suffix_pattern = (
        any_of(word[::-1] for word in words)
        for words in (rules.search_stop_words, rules.suffixes)
    )
    pattern = f" (?:{stop_word_pattern}(?![^ ])|{suffix_pattern}(?=[^ ]{{3}}))"
    return reverse(
        regexp_replace(concat(lit(" "), reverse(normalized_text)), pattern, " ")
    )


def unpivot_text_fields(questions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one (id, field, text) row per question and non-null searchable field."""
    fields = ", ".join(f"'{name}', {name}" for name in SEARCHABLE_FIELDS)
    return questions.selectExpr(
        "id",
        *extra_columns,
        f"stack({len(SEARCHABLE_FIELDS)}, {fields}) AS (field, text)",
    ).where("text IS NOT NULL")


def analyze_fields(
    questions: DataFrame, rules: TextRules, *extra_columns: str
) -> DataFrame:
    """Return the ordered `terms` and their count, `field_length`, per question and field.

    Stop words remain as empty terms so that phrases can be matched across them.
    """
    terms = split(reduce_to_terms(normalize_tokens("text"), rules), " ")
    return (
        unpivot_text_fields(questions, *extra_columns)
        .select("id", *extra_columns, "field", terms.alias("terms"))
        .withColumn(
            "field_length", expr("CAST(size(array_remove(terms, '')) AS BIGINT)")
        )
    )


def explode_terms(fields: DataFrame) -> DataFrame:
    """Explode analyzed fields into one row per non-empty term."""
    return fields.selectExpr(
        "id", "field", "posexplode(terms) AS (token_pos, term)"
    ).where("term != ''")

"""Feature extraction and sample selection for classifier training and inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.text import any_of, decompose
from folioflow.functions.values import map_values_sorted_by_key
from folioflow.sources.rules import TextRules

LABELLED_YEAR = 2025
STATEMENT_KEY_LENGTH = 200

# Ignore words under four letters and truncate the rest to seven as an approximate stem.
MIN_WORD_LENGTH = 4
STEM_LENGTH = 7


def question_text() -> Column:
    """Concatenate a question's passage, statement and options, excluding rubric and table text."""
    return concat_ws(
        " ", "texto_base", "enunciado", map_values_sorted_by_key("alternativas")
    )


def extract_stems(text: ColumnOrName, rules: TextRules) -> Column:
    """Extract lowercase word stems in order, removing accents and stop words."""
    normalized = regexp_replace(decompose(lower(text)), r"\p{Mn}+", "")
    not_a_stop_word = f"(?!{any_of(rules.label_stop_words)}(?![a-z]))"
    stem_pattern = (
        f"(?<![a-z]){not_a_stop_word}([a-z]{{{MIN_WORD_LENGTH},{STEM_LENGTH}}})[a-z]*"
    )
    return regexp_extract_all(normalized, lit(stem_pattern), 1)


def tokenize_questions(questions: DataFrame, rules: TextRules) -> DataFrame:
    """Return each question's id and the `tokens` used as classifier input."""
    return questions.select("id", extract_stems(question_text(), rules).alias("tokens"))


def statement_key() -> Column:
    """Build the deduplication key for general questions, which repeat in every course's booklet."""
    normalized = regexp_replace(lower("enunciado"), r"[^\p{L}\p{N}_]+", " ")
    return substring(normalized, 1, STATEMENT_KEY_LENGTH)


def training_set(questions: DataFrame, year: int = LABELLED_YEAR) -> DataFrame:
    """Build training samples, including `text`, from the given year's labelled general questions.

    Questions are deduplicated by statement, keeping the smallest id. The class code is the part of
    the label before the first dot.
    """
    return (
        questions.withColumn("label", get("competencias", 0))
        .where((col("ano") == year) & expr("componente = 'FG' AND label IS NOT NULL"))
        .groupBy(statement_key().alias("statement_key"))
        .agg(
            F.min(struct("id", "label", question_text().alias("text"))).alias("sample"),
            count("*").alias("copies"),
        )
        .selectExpr(
            "sample.id",
            "statement_key",
            "sample.label",
            "substring_index(sample.label, '.', 1) AS class_code",
            "copies",
            "sample.text",
        )
    )


def needs_label(year: int = LABELLED_YEAR) -> Column:
    """Return a predicate matching general questions outside `year` that have no competence."""
    is_unlabelled = expr("coalesce(array_size(competencias), 0) = 0")
    return (col("ano") != year) & (col("componente") == "FG") & is_unlabelled

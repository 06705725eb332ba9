"""Parse questions into their supporting passage, statement and options.

Each function operates row by row on `body`, the array of a question's non-blank lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    lpad,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from folioflow.functions.text import find_matching_positions, regex, trim
from folioflow.operators.frames import evaluate_once
from folioflow.sources.document_schema import OPTION_LETTERS

LETTERS = "letters"
BULLETS = "bullets"

_OPTION_LETTER = regex(r"^\s*([A-E])(?!\S)")

# OCR misreads circled option letters as bullets. Match them with a strict and a loose pattern.
_BULLET_GLYPHS = "[O0QÓ©®●○◯@]{1,2}"
_CLEAR_BULLET = regex(rf"^\s*{_BULLET_GLYPHS}\s+\S")
_POSSIBLE_BULLET = regex(rf"^\s*(?:{_BULLET_GLYPHS}|\(\s*[A-E©®]\s*\))")

# Keywords of the instruction that precedes the options, and the footer that may follow them.
_INSTRUCTION = regex(
    "correto|correta|assinale|afirma|descreve|conclui", ignore_case=True
)
_FOOTER = regex(r"^\s*(?:CANDIDATOS|CADERNO GERAL.*)\s*\z")

# Matches a passage's source citation.
_CITATION = regex(
    r"Dispon[ií]vel em|Acesso em|\(adaptado\)|\bp\.\s*\d|,\s*(19|20)\d\d\.?\s*$",
    ignore_case=True,
)


def _with_lettered_starts(questions: DataFrame) -> DataFrame:
    """Add `lettered`: the start line positions of options A to D or E, or null if not found.

    Each line is encoded as one character so that a regex can find the sequence. 'A' is also a
    Portuguese article, so the search runs in reverse to find the last A followed by B, C and D.
    """
    line_markers = transform(
        "body", lambda line: lpad(regexp_extract(line, _OPTION_LETTER, 1), 1, ".")
    )
    tail_length_sql = (
        "length(regexp_extract(reverse(marks), '^[^D]*+D[^C]*+C[^B]*+B[^A]*+A', 0))"
    )
    starts_sql = """array_remove(
        aggregate(
            array('B', 'C', 'D', 'E'),
            array(length(marks) - tail + 1),
            (found, letter) -> found || array(locate(letter, marks, element_at(found, -1)))),
        0)"""
    return (
        questions.withColumn("marks", array_join(line_markers, ""))
        .withColumn("tail", expr(tail_length_sql))
        .withColumn(
            "lettered", expr(f"IF(NOT is_essay AND tail > 0, {starts_sql}, NULL)")
        )
    )


def _with_bulleted_starts(questions: DataFrame) -> DataFrame:
    """Add `bulleted` (five bullet positions) and `footers` where OCR lost the option letters."""
    needs_fallback = expr("NOT is_essay AND touches_ocr AND lettered IS NULL")
    patterns = {
        "clear": _CLEAR_BULLET,
        "possible": _POSSIBLE_BULLET,
        "instructions": _INSTRUCTION,
        "footers": _FOOTER,
    }
    positions = {
        name: when(needs_fallback, find_matching_positions("body", p))
        for name, p in patterns.items()
    }
    instruction_sql = (
        "array_max(filter(instructions, at -> at < try_element_at(possible, -5)))"
    )
    starts_sql = """CASE
        WHEN size(clear) >= 5 THEN slice(clear, -5, 5)
        WHEN instruction IS NOT NULL THEN slice(filter(possible, at -> at > instruction), 1, 5)
    END"""
    return (
        evaluate_once(questions, **positions)
        .withColumn("instruction", expr(instruction_sql))
        .withColumn("bulleted", expr(starts_sql))
    )


def with_options(questions: DataFrame) -> DataFrame:
    """Add `options` (texts in letter order), `option_style` and `start_pos` (A's line in `body`).

    For essays and questions without four or five options, `options` is empty and the rest are null.
    """
    is_lettered = isnotnull("lettered")

    def extract_option_text(start: Column, stop: Column) -> Column:
        first_line = element_at("body", start)
        without_marker = when(
            is_lettered, regexp_replace(first_line, _OPTION_LETTER, "")
        ).otherwise(regexp_replace(first_line, _POSSIBLE_BULLET, ""))
        option_lines = concat(
            array(without_marker), F.slice("body", start + 1, stop - start - 1)
        )
        return array_join(array_remove(transform(option_lines, trim), ""), " ")

    stops = expr(
        """slice(starts, 2, 4) || array(coalesce(
            array_min(filter(footers, at -> at > element_at(starts, -1))), size(body) + 1))"""
    )
    return (
        questions.transform(_with_lettered_starts)
        .transform(_with_bulleted_starts)
        .withColumn("starts", coalesce("lettered", "bulleted"))
        .select(
            *questions.columns,
            coalesce(zip_with("starts", stops, extract_option_text), array()).alias(
                "options"
            ),
            when(is_lettered, LETTERS)
            .when(isnotnull("starts"), BULLETS)
            .alias("option_style"),
            get("starts", 0).alias("start_pos"),
        )
    )


def explode_options(questions: DataFrame, option_style: str) -> DataFrame:
    """Return one row per option for questions with the given option style."""
    return (
        with_options(questions)
        .select(
            "*", posexplode(when(col("option_style") == option_style, col("options")))
        )
        .select(
            "file_id",
            "seq",
            get(lit(list(OPTION_LETTERS)), "pos").alias("letter"),
            col("col").alias("option_text"),
            "start_pos",
        )
    )


def with_statement(questions: DataFrame) -> DataFrame:
    """Split the body before `start_pos` into `texto_base` (passage) and `enunciado` (statement).

    The passage ends at its last source citation, but the final paragraph always belongs to the
    statement. `paragraphs` holds the total paragraph count.
    """
    delimited_lines = transform(
        expr("slice(body, 1, coalesce(start_pos - 1, size(body)))"),
        lambda line: concat(
            when(line.startswith(" "), "\n").otherwise(" "), trim(line)
        ),
    )
    paragraphs = array_remove(split(ltrim(array_join(delimited_lines, "")), "\n"), "")
    citation_positions = array_remove(
        find_matching_positions("parts", _CITATION), size("parts")
    )
    return (
        questions.withColumn("parts", paragraphs)
        .withColumn("cited", coalesce(array_max(citation_positions), lit(0)))
        .selectExpr(
            *questions.columns,
            r"array_join(slice(parts, 1, cited), '\n\n') AS texto_base",
            r"array_join(slice(parts, cited + 1, size(parts)), '\n\n') AS enunciado",
            "size(parts) AS paragraphs",
        )
    )

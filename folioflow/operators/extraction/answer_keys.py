"""Parse answer keys laid out as number-answer pairs or as a grid of numbers above answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    max_by,
    regexp_extract,
    struct,
    translate,
    upper,
    when,
)

from folioflow.functions.text import has_text, regex, trim
from folioflow.operators.file_order import line_order
from folioflow.operators.sequences import Sequences, before, overall, cumulative

# Parsing a grid as pairs yields a few wrong answers, so a file with at least this many grid
# answers is treated as a grid.
MIN_GRID_ANSWERS = 20

# Number and answer patterns per layout. Asterisks and hyphens are placeholders for missing letters.
_PAIR_NUMBER = regex(r"^(?:QUEST[ÃA]O\s+)?([0-9]{1,2})\z")
_PAIR_ANSWER = r"^(?:[A-E]|ANULADA|\*+|-+)\z"
_GRID_NUMBER = r"^[0-9]{1,9}\z"
_GRID_ANSWER = r"^(?:[A-E]|ANULAD[AO])\z"


def _tokenize_lines(key_lines: DataFrame) -> DataFrame:
    """Parse each non-blank line as a candidate number or answer for both layouts."""
    token = col("token")
    return (
        key_lines.where(has_text("line"))
        .withColumn("token", upper(trim("line")))
        .select(
            "file_id",
            "line_no",
            regexp_extract(token, _PAIR_NUMBER, 1).try_cast("int").alias("pair_number"),
            when(token.rlike(_PAIR_ANSWER), token).alias("pair_answer"),
            when(token.rlike(_GRID_NUMBER), token.try_cast("int")).alias("grid_number"),
            when(token.rlike(_GRID_ANSWER), translate(token, "O", "A")).alias(
                "grid_answer"
            ),
        )
    )


def _parse_candidate_answers(tokens: DataFrame, file_order: Sequences) -> DataFrame:
    """Return every candidate (layout, numero, answer) per file, with the answer's line_no.

    In a grid, an answer is offset from its number by the length of the run of numbers. Both get
    the number's position as their `slot`, so an aggregation can match them without a self-join.
    A run is kept only if all of its numbers have an answer.
    """
    indexed_tokens = file_order.scan(
        tokens,
        position=cumulative.count(),
        previous=before.nearest(struct("pair_number", "grid_number")),
    )
    is_number = isnotnull("grid_number")
    is_run_start = is_number & isnull("previous.grid_number")
    with_run_bounds = file_order.scan(
        indexed_tokens,
        run_start=cumulative.max(when(is_run_start, col("position"))),
        run_end=cumulative.max(when(is_number, col("position"))),
    )
    unpivoted = with_run_bounds.selectExpr(
        "file_id",
        "line_no",
        """stack(2,
            'pairs', position, position, position, previous.pair_number, pair_answer,
            'grid', run_start, run_end,
                IF(grid_number IS NULL, position - (run_end - run_start + 1), position),
                grid_number, grid_answer
        ) AS (layout, run_start, run_end, slot, numero, answer)""",
    )
    candidates = (
        unpivoted.where("slot <= run_end")
        .groupBy("file_id", "layout", "run_start", "slot")
        .agg(*(F.max(name).alias(name) for name in ("numero", "answer", "line_no")))
        .where("numero IS NOT NULL")
    )
    run_order = file_order.within("layout", "run_start")
    return run_order.scan(candidates, unanswered=overall.count(isnull("answer"))).where(
        "unanswered = 0"
    )


def read_answer_keys(
    lines: DataFrame, min_grid_answers: int = MIN_GRID_ANSWERS
) -> DataFrame:
    """Return one row per answer key file and answered question, keeping the last answer listed."""
    key_lines = lines.where("kind = 'gabarito'")
    file_order = line_order(key_lines)
    answers = (
        _parse_candidate_answers(_tokenize_lines(key_lines), file_order)
        .groupBy("file_id", "layout", "numero")
        .agg(
            max_by("answer", "line_no").alias("answer"),
            F.max("line_no").alias("line_no"),
        )
    )
    is_grid = col("layout") == "grid"
    return (
        file_order.scan(answers, grid_answers=overall.count(is_grid))
        .where(is_grid == (col("grid_answers") >= min_grid_answers))
        .select("file_id", "numero", "answer", "layout")
    )

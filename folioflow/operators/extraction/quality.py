"""Question-level and booklet-level data quality checks for an extraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    size,
    when,
)

from folioflow.functions.glyphs import measure_legibility
from folioflow.operators.extraction.documents import PROVENANCE
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key
from folioflow.operators.sequences import Sequences, cumulative

# When OCR interleaves two page columns, few questions pass validation and even those are suspect.
MIN_OCR_COVERAGE_PERCENT = 60

# Content validation rules in order of precedence, each mapped to its rejection reason.
_REJECT_REASON = """CASE
    WHEN is_illegible THEN 'texto_ilegivel_encoding_pdf (requer OCR)'
    WHEN lacks_statement THEN 'enunciado_vazio'
    WHEN NOT is_essay AND option_count < 4
        THEN format_string('alternativas_incompletas(%d)', option_count)
    WHEN NOT is_essay AND key_entry IS NULL THEN 'sem_gabarito'
    WHEN instr('ABCDE', gabarito) > option_count
        THEN format_string('gabarito_%s_sem_alternativa', gabarito)
    WHEN occurrence > 1 THEN 'id_duplicado'
END"""
_LOW_COVERAGE_REASON = (
    "ocr_cobertura_insuficiente(%d/%d objetivas; provavel mistura de colunas)"
)

CONTENT_COLUMNS = ("texto_base", "enunciado", "options", "media")


def compute_quality_flags(questions: DataFrame) -> DataFrame:
    """Replace the content columns with the validation rules' inputs to keep joins narrow."""
    text = concat_ws("", "texto_base", "enunciado", "options")
    quality_flags = {
        "is_illegible": measure_legibility(text).illegible,
        "lacks_statement": col("enunciado") == "",
        "option_count": size("options"),
    }
    return questions.withColumns(quality_flags).drop(*CONTENT_COLUMNS)


def with_reject_reason(
    flagged_questions: DataFrame, file_order: Sequences
) -> DataFrame:
    """Add `motivo`: the reason for the first content rule a question fails, or null if it passes.

    Rejected questions still count toward duplicate ids, since a repeated number is suspect.
    """
    with_occurrence = file_order.within("id").scan(
        flagged_questions, occurrence=cumulative.count()
    )
    return with_occurrence.withColumn("motivo", expr(_REJECT_REASON)).drop("occurrence")


def compute_booklet_coverage(
    verdicts: DataFrame, booklets: DataFrame, lines: DataFrame, answers: DataFrame
) -> DataFrame:
    """Add per-booklet counts, answer key `coverage` and a `held_back` flag for low OCR coverage."""
    question_counts = verdicts.groupBy("file_id").agg(
        expr("count(*) AS questions"),
        expr("count_if(motivo IS NULL) AS passed"),
        expr("count_if(motivo IS NULL AND NOT is_essay) AS recovered"),
        expr("count_if(matrix_answer = key_entry) AS agree"),
        expr("count_if(matrix_answer != key_entry) AS differ"),
    )
    ocr_page_counts = (
        lines.where("is_ocr")
        .groupBy("file_id")
        .agg(count_distinct("page").alias("ocr_pages"))
    )
    answer_counts = answers.groupBy(col("file_id").alias("key_id")).agg(
        expr("count(*) AS key_entries"),
        expr("count_if(answer RLIKE '^[A-E]') AS expected"),
    )
    count_columns = [
        *question_counts.columns[1:],
        "ocr_pages",
        "key_entries",
        "expected",
    ]
    has_low_coverage = f"100 * recovered < {MIN_OCR_COVERAGE_PERCENT} * expected"
    return (
        skew_aware_join(booklets, answer_counts, ["key_id"], "file_id")
        .join(question_counts, "file_id", "left")
        .join(ocr_page_counts, "file_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "*",
            "coalesce(try_divide(recovered, expected), 1) AS coverage",
            f"ocr_pages > 0 AND {has_low_coverage} AS held_back",
        )
    )


def build_booklet_report(
    coverage: DataFrame, rubrics: DataFrame, matrix_choices: DataFrame
) -> DataFrame:
    """Add valid and rejected counts per booklet, and flag each exam's best booklet as `chosen`."""
    rubric_counts = rubrics.groupBy(col("file_id").alias("rubric_id")).agg(
        count("*").alias("rubrics")
    )
    booklet_stats = coverage.selectExpr(
        "*", "IF(held_back, 0, passed) AS valid", "questions - valid AS rejected"
    )
    best_booklets = first_per_key(
        booklet_stats, ["ano", "slug"], [desc("valid"), "name"]
    )
    has_matrix = col("accepted")
    return (
        skew_aware_join(booklet_stats, rubric_counts, ["rubric_id"], "file_id")
        .join(best_booklets.selectExpr("file_id", "true AS chosen"), "file_id", "left")
        .join(matrix_choices.select("file_id", "accepted"), "file_id", "left")
        .fillna({"rubrics": 0, "chosen": False})
        .withColumns(
            {name: when(has_matrix, col(name)) for name in ("agree", "differ")}
        )
        .drop("accepted")
    )


def _filter_to_chosen_booklets(report: DataFrame, verdicts: DataFrame) -> DataFrame:
    chosen_booklets = report.where("chosen").select(
        "file_id", "held_back", "recovered", "expected"
    )
    return skew_aware_join(verdicts, chosen_booklets, ["file_id"], "seq", "inner")


def select_accepted_questions(report: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the validation results for questions accepted into the corpus."""
    return _filter_to_chosen_booklets(report, verdicts).where(
        "motivo IS NULL AND NOT held_back"
    )


def select_rejected_questions(report: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the chosen booklets' rejected questions, with a `level` of 'question' or 'booklet'."""
    booklet_reason = format_string(_LOW_COVERAGE_REASON, "recovered", "expected")
    return (
        _filter_to_chosen_booklets(report, verdicts)
        .where("motivo IS NOT NULL OR held_back")
        .select(
            "file_id",
            "seq",
            "id",
            expr("IF(motivo IS NULL, 'booklet', 'question') AS level"),
            coalesce("motivo", booklet_reason).alias("motivo"),
            expr(PROVENANCE).alias("origem"),
            col("first_page").alias("pagina"),
        )
    )

"""Segment booklets into questions.

Boundaries are computed from the few marker lines (question headings and the questionnaire title)
alone. The full text is shuffled only once, to assign lines to those boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substring,
    translate,
    upper,
    when,
)

from folioflow.functions.booklets import HEADING_PATTERN, OCR_HEADING_PATTERN
from folioflow.functions.text import has_text, regex
from folioflow.operators.file_order import line_order
from folioflow.operators.sequences import Sequences, after, before, overall, cumulative

# Characters that OCR confuses with digits, and their replacement digits.
_OCR_DIGIT_CORRECTIONS = ("OSBIL|", "058111")

# No booklet has more questions than this, so a larger OCR number has spurious trailing characters.
MAX_QUESTION_NUMBER = 60
# Maximum increase from the last accepted question number to a noisy OCR number.
MAX_NUMBER_JUMP = 3
# A heading repeated within this many lines is a duplicate, read from both the text layer and OCR.
MAX_DUPLICATE_HEADING_DISTANCE = 3

_TWO_DIGIT_NUMBERS = 100

# Title of the opinion questionnaire at the end of a booklet, which restarts question numbering.
_QUESTIONNAIRE = regex(r"QUEST\s*I\s*ON[ÁA]RIO\s+DE\s+PERCEP", ignore_case=True)
_MARKER_PREFILTER = regex("QUEST", ignore_case=True)


def _parse_ocr_number(line_col: str) -> Column:
    digits = translate(
        upper(regexp_extract(line_col, OCR_HEADING_PATTERN, 2)), *_OCR_DIGIT_CORRECTIONS
    )
    exceeds_max = digits.try_cast("int") > MAX_QUESTION_NUMBER
    return when(exceeds_max, substring(digits, 1, 2)).otherwise(digits).try_cast("int")


def _is_accepted(last_number: Column, heading: Column) -> Column:
    is_in_sequence = (heading["numero"] - last_number).between(1, MAX_NUMBER_JUMP)
    return ~heading["is_noisy"] | heading["is_essay"] | is_in_sequence


def _update_last_number(last_number: Column, landmark: Column) -> Column:
    heading = landmark["heading"]
    should_update = _is_accepted(last_number, heading) & ~heading["is_essay"]
    return when(should_update, heading["numero"]).otherwise(last_number)


def _find_marker_lines(lines: DataFrame, file_order: Sequences) -> DataFrame:
    """Return the lines containing an accepted `heading` or the questionnaire title.

    `position` is the running count of non-blank lines in the file.
    """
    pruned_lines = lines.select(
        "file_id",
        "line_no",
        "is_ocr",
        has_text("line").alias("is_filled"),
        when(col("line").rlike(_MARKER_PREFILTER), col("line")).alias("line"),
    )
    indexed_lines = file_order.scan(
        pruned_lines,
        position=cumulative.count("is_filled"),
        scanned=overall.max("is_ocr"),
    )
    exact_number = regexp_extract("line", HEADING_PATTERN, 2).try_cast("int")
    number = coalesce(exact_number, when(col("scanned"), _parse_ocr_number("line")))
    essay_labels = (
        regexp_extract("line", pattern, 1)
        for pattern in (HEADING_PATTERN, OCR_HEADING_PATTERN)
    )
    heading = struct(
        (concat(*essay_labels) != "").alias("is_essay"),
        number.alias("numero"),
        exact_number.isNull().alias("is_noisy"),
    )
    candidates = indexed_lines.where("line IS NOT NULL").select(
        "file_id",
        "line_no",
        "position",
        when(number.isNotNull(), heading).alias("heading"),
        col("line").rlike(_QUESTIONNAIRE).alias("is_questionnaire"),
    )
    accepted_heading = when(_is_accepted(col("state"), col("heading")), col("heading"))
    return (
        file_order.run_machine(
            candidates, _update_last_number, states=_TWO_DIGIT_NUMBERS
        )
        .withColumn("heading", accepted_heading)
        .where("heading IS NOT NULL OR is_questionnaire")
    )


def find_question_headings(lines: DataFrame) -> DataFrame:
    """Return the question headings found in booklet lines.

    In files with OCR lines, a misread heading (`is_noisy`) is also accepted if it is an essay
    heading or its number continues the sequence of previously accepted headings.
    """
    marker_lines = _find_marker_lines(lines, line_order(lines))
    return marker_lines.where("heading IS NOT NULL").select(
        "file_id", "line_no", "heading.*"
    )


def _find_boundaries(marker_lines: DataFrame, file_order: Sequences) -> DataFrame:
    """Identify the lines where a `question` starts or the exam `ends`."""
    heading_with_position = expr(
        "IF(heading IS NOT NULL, struct(heading, position), NULL)"
    )
    is_duplicate = f"""coalesce(
        next.heading.is_essay = heading.is_essay AND next.heading.numero = heading.numero
        AND next.position - position <= {MAX_DUPLICATE_HEADING_DISTANCE}, false)"""
    deduplicated = file_order.scan(
        marker_lines, next=after.nearest(heading_with_position)
    ).withColumn("heading", expr(f"IF({is_duplicate}, NULL, heading)"))
    numbered_markers = file_order.scan(
        deduplicated,
        seq=cumulative.count(isnotnull("heading")),
        essay_no=cumulative.count("heading.is_essay"),
        highest=before.max(expr("IF(heading.is_essay, NULL, heading.numero)")),
    )
    return numbered_markers.selectExpr(
        "file_id",
        "line_no",
        """IF(heading IS NULL, NULL, struct(
            CAST(seq AS INT) AS seq,
            heading.is_essay,
            heading.numero,
            CAST(IF(heading.is_essay, essay_no, NULL) AS INT) AS essay_no)) AS question""",
        "is_questionnaire AND seq > 0 OR NOT heading.is_essay AND heading.numero < highest AS ends",
    )


def question_segments(lines: DataFrame) -> DataFrame:
    """Return one row per question in each booklet, stopping at the closing questionnaire.

    `seq` and `essay_no` are the question and essay ordinals within the file, and `line_no` is the
    heading's line number. `lines` holds the heading followed by the non-blank body lines, as
    structs of their columns.
    """
    file_order = line_order(lines)
    line_columns = [
        name for name in lines.columns if name not in ("file_id", "line_no")
    ]
    content = lines.where(has_text("line")).select(
        "file_id",
        "line_no",
        lit(True).alias("is_content"),
        struct("line_no", *line_columns).alias("content"),
    )
    boundaries = _find_boundaries(
        _find_marker_lines(lines, file_order), file_order
    ).withColumn("is_content", lit(False))
    assigned_lines = file_order.then_by("is_content").scan(
        content.unionByName(boundaries, allowMissingColumns=True),
        current=cumulative.nearest("question"),
        endings=cumulative.count("ends"),
    )
    return (
        assigned_lines.where("is_content AND current IS NOT NULL AND endings = 0")
        .groupBy("file_id", "current")
        .agg(sort_array(collect_list("content")).alias("lines"))
        .selectExpr(
            "file_id",
            "current.*",
            "lines[0].line_no AS line_no",
            "array_min(lines.page) AS first_page",
            "array_max(lines.page) AS last_page",
            "array_contains(lines.is_ocr, true) AS touches_ocr",
            "lines",
        )
    )


def body_lines() -> Column:
    """Return a segment's `lines` array without the heading."""
    return expr("slice(lines, 2, size(lines))")


def with_body(segments: DataFrame) -> DataFrame:
    """Add `body`: the text of each line after the segment's heading."""
    return segments.withColumn("body", body_lines()["line"])

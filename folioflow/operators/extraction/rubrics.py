"""Split a rubric file into the model answers for a booklet's essay questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    posexplode,
    split,
    when,
)

from folioflow.functions.glyphs import repair_ligatures, remove_control_characters
from folioflow.functions.text import collapse_space, has_text, regex
from folioflow.operators.file_order import line_order
from folioflow.operators.sequences import Sequences, after, cumulative

# A rubric starts at its heading and ends at the next essay or at a page or section header.
_HEADING = regex(r"PADR[ÃA]O\s+(?:DE\s+)?RESPOSTA", ignore_case=True)
_ENDINGS = (
    regex(r"QUEST[ÃA]O\s+DISCURSIVA\s+\d", ignore_case=True),
    regex(r"\n\s*(?:NOVEMBRO|FORMA[ÇC][ÃA]O GERAL|COMPONENTE ESPEC)", ignore_case=True),
)

# Lookahead for the first word of a rubric heading or an essay heading.
_FIRST_WORD = regex(r"(?=(?:PADR|QUEST)[ÃA]O\s)", ignore_case=True)


def _extract_rubric_parts(lines: DataFrame, file_order: Sequences) -> DataFrame:
    """Return the line parts inside each rubric, including its heading, numbered by `section`.

    Lines are split before each word that may start a heading or an end marker. Both span at most
    three words, so looking ahead two non-blank parts is enough to confirm a match.
    """
    text = concat(remove_control_characters("line"), lit("\n"))
    parts = lines.select(
        "file_id",
        "line_no",
        posexplode(split(text, _FIRST_WORD)).alias("part_no", "part"),
    )
    parts = file_order.scan(
        parts, next=after.nearest(when(has_text("part"), col("part")))
    )
    part_with_next = when(has_text("part"), concat_ws("", "part", "next"))
    parts = file_order.scan(parts, next_two=after.nearest(part_with_next))

    lookahead = concat_ws("", "part", "next_two")
    is_rubric_start = lookahead.rlike(f"^{_HEADING}")
    is_essay_start = lookahead.rlike(f"^{_ENDINGS[0]}")
    # Ligature repair may remove a line break before a lowercase letter, invalidating a header match.
    keeps_line_break = (col("part_no") == 0) & ~col("part").rlike("^[a-z]")
    is_header = keeps_line_break & concat(lit("\n"), "part").rlike(_ENDINGS[1])
    boundary_flag = when(is_rubric_start, True).when(is_essay_start | is_header, False)
    flagged_parts = parts.withColumn("opens", boundary_flag).drop("next", "next_two")
    with_sections = file_order.scan(
        flagged_parts,
        section=cumulative.count("opens"),
        inside=cumulative.nearest("opens"),
    )
    return with_sections.where("inside")


def split_rubrics(lines: DataFrame) -> DataFrame:
    """Return one row per rubric, with its `ordinal` in the file.

    Words may span line breaks, so the text is concatenated before it is repaired and split. Text
    outside any rubric is dropped first, and lines are only concatenated within a single rubric.
    """
    rubric_lines = lines.where("kind = 'padrao'")
    file_order = line_order(rubric_lines).then_by("part_no")
    sections = (
        _extract_rubric_parts(rubric_lines, file_order)
        .groupBy("file_id", "section")
        .agg(expr("sort_array(collect_list(struct(line_no, part_no, part))) AS parts"))
        .selectExpr(
            "file_id", "parts[0] AS first", "array_join(parts.part, '') AS text"
        )
    )
    rubric_text = col("piece")
    for end_pattern in _ENDINGS:
        rubric_text = split(rubric_text, end_pattern, 2)[0]
    rubrics = (
        sections.select(
            "file_id",
            "first.line_no",
            "first.part_no",
            posexplode(split(repair_ligatures("text"), _HEADING)).alias("at", "piece"),
        )
        .where("at > 0")
        .select(
            "file_id",
            "line_no",
            "part_no",
            "at",
            collapse_space(rubric_text).alias("rubric"),
        )
    )
    numbered_rubrics = file_order.then_by("at").scan(
        rubrics, ordinal=cumulative.count()
    )
    return numbered_rubrics.select("file_id", col("ordinal").cast("int"), "rubric")

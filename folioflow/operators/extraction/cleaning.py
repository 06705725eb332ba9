"""Clean files that were decoded as plain text lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, length

from folioflow.functions.booklets import MAX_DRAFT_LENGTH, is_noise, has_draft_marker
from folioflow.functions.glyphs import WATERMARK, repair_line
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize


def filter_booklet_lines(lines: DataFrame) -> DataFrame:
    """Return booklet lines, excluding answer keys and rubrics."""
    return lines.where("kind = 'prova'").select(
        "file_id", "line_no", "page", "line", "is_ocr"
    )


def repair_lines(lines: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Return each line's `repaired` text and a `changed` flag."""
    return lines.withColumn("repaired", repair_line("line", watermark)).selectExpr(
        "file_id", "line_no", "repaired", "repaired != line AS changed"
    )


def find_content_pages(lines: DataFrame) -> DataFrame:
    """Return the file_id and page of every non-draft page."""
    return (
        lines.groupBy("file_id", "page")
        .agg(
            F.sum(length("line") + 1).alias("length"),
            bool_or(has_draft_marker("line")).alias("says_draft"),
        )
        .where(~col("says_draft") | (col("length") > MAX_DRAFT_LENGTH))
        .select("file_id", "page")
    )


def drop_noise(
    lines: DataFrame, pages: DataFrame, headers: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the repaired booklet lines on `pages`, without blank lines and boilerplate.

    `pages` comes from `find_content_pages`. `headers` maps file_id to its running `header`; files
    missing from it are dropped if `how` is 'inner'. Headers are joined to the pages first so that
    the lines are joined only once.
    """
    pages = materialize(skew_aware_join(pages, headers, ["file_id"], "page", how))
    content_lines = skew_aware_join(
        lines, pages, ["file_id", "page"], "line_no", "inner"
    )
    repaired = evaluate_once(content_lines, line=repair_line("line"))
    return repaired.where(~is_noise("line", "header")).select(*lines.columns)

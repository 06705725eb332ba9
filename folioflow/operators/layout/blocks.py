"""Determine the reading order of a page's text blocks, from the text layer or from OCR."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.booklets import HEADING_PATTERN, OCR_HEADING_PATTERN
from folioflow.functions.text import first_line, has_text, regex, trim
from folioflow.operators.file_order import page_order
from folioflow.operators.layout.pages import filter_booklet_pages
from folioflow.operators.sequences import cumulative

# Tolerance, in points, for matching an OCR block to a text-layer heading.
TITLE_MARGIN_X = 40
TITLE_MARGIN_Y = 2

_IS_RIGHT = "b.x0 + b.x1 >= width"


def _in_different_columns_sql(first_block: str, second_block: str) -> str:
    """Build a SQL predicate for whether two blocks' left edges put them in different columns."""
    return f"coalesce(abs({first_block}.x0 - {second_block}.x0) > width / 4, false)"


def _sort_blocks_sql(blocks: str) -> str:
    """Build SQL that sorts blocks top to bottom, left column first if `two_columns` is true."""
    return f"""sort_array(transform({blocks}, (b, i) ->
        struct(two_columns AND {_IS_RIGHT} AS is_right, b.y0 AS y, i AS at, b AS block))).block"""


def _extract_heading_blocks(blocks: ColumnOrName) -> Column:
    """Return the blocks that start with a question heading, each truncated to that line."""
    first_line_blocks = transform(
        blocks,
        lambda block: block.withField("text", trim(first_line(trim(block["text"])))),
    )
    return F.filter(
        first_line_blocks, lambda block: block["text"].rlike(HEADING_PATTERN)
    )


def sort_in_reading_order(pages: DataFrame) -> DataFrame:
    """Add `two_columns` and reorder `blocks`, so that side-by-side questions do not interleave."""
    has_two_columns = expr(
        _in_different_columns_sql("get(titles, 0)", "get(titles, 1)")
    )
    return (
        pages.withColumn("titles", _extract_heading_blocks("blocks"))
        .withColumn("two_columns", has_two_columns)
        .withColumn(
            "blocks", expr(f"IF(two_columns, {_sort_blocks_sql('blocks')}, blocks)")
        )
        .drop("titles")
    )


def split_block_lines(text: ColumnOrName) -> Column:
    """Split a block into lines, indenting the first by exactly one space to mark a new paragraph."""
    indented = regexp_replace(text, regex(r"^[^\S\n]*"), " ")
    return when(length(text) > 0, split(regexp_replace(indented, r"\n\z", ""), "\n"))


def extract_text_layer_lines(pages: DataFrame) -> DataFrame:
    """Return each booklet's text-layer lines in reading order, numbered per file."""
    booklets = filter_booklet_pages(pages)
    page_lines = flatten(array_compact(transform("blocks.text", split_block_lines)))
    lines = sort_in_reading_order(booklets).select(
        "file_id", "page", "two_columns", posexplode(page_lines).alias("at", "line")
    )
    numbered_lines = (
        page_order(booklets).then_by("at").scan(lines, line_no=cumulative.count())
    )
    return numbered_lines.select(
        "file_id", col("line_no").cast("int"), "page", "two_columns", "line"
    )


def with_merged_ocr(pages: DataFrame) -> DataFrame:
    """Add `merged_blocks`: the OCR blocks merged with the text-layer headings.

    Broken fonts rarely affect headings, whereas OCR tends to misread their numbers. Each block has
    an `is_title` flag. The column is null for pages that were not scanned.
    """
    near_heading_flags = expr(f"""transform(ocr_blocks, b -> exists(titles, t ->
            b.x0 < t.x1 + {TITLE_MARGIN_X} AND b.x1 > t.x0 - {TITLE_MARGIN_X}
            AND b.y0 < t.y1 + {TITLE_MARGIN_Y} AND b.y1 > t.y0 - {TITLE_MARGIN_Y}))""")

    def strip_ocr_heading(block: Column, is_near_heading: Column) -> Column:
        text = block["text"]
        has_ocr_heading = is_near_heading & first_line(text).rlike(OCR_HEADING_PATTERN)
        body_text = when(
            has_ocr_heading, regexp_replace(text, r"^[^\n]*\n?", "")
        ).otherwise(text)
        return block.withField("text", body_text).withField("is_title", lit(False))

    has_two_columns_sql = f"""
        {_in_different_columns_sql(f"get(filter(kept, b -> NOT {_IS_RIGHT}), 0)",
                    f"get(filter(kept, b -> {_IS_RIGHT}), 0)")}
        AND 10 * size(filter(kept, b -> b.x0 < width / 2 AND width / 2 < b.x1)) < size(kept)"""
    headings = transform(
        _extract_heading_blocks("blocks"),
        lambda heading: heading.withField("is_title", lit(True)),
    )
    merged_blocks_sql = (
        f"IF(size(titles) > 0, {_sort_blocks_sql('concat(kept, titles)')}, scanned)"
    )
    return (
        pages.withColumn("titles", when(isnotnull("ocr_blocks"), headings))
        .withColumn(
            "scanned", zip_with("ocr_blocks", near_heading_flags, strip_ocr_heading)
        )
        .withColumn("kept", F.filter("scanned", lambda block: has_text(block["text"])))
        .withColumn("two_columns", expr(has_two_columns_sql))
        .selectExpr(*pages.columns, f"{merged_blocks_sql} AS merged_blocks")
    )


def explode_merged_ocr_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block of each scanned page, with misread headings replaced."""
    return (
        with_merged_ocr(pages.where("ocr_blocks IS NOT NULL"))
        .select(
            "file_id", "page", posexplode_outer("merged_blocks").alias("at", "block")
        )
        .where("at IS NOT NULL")
        .select(
            "file_id",
            "page",
            (col("at") + 1).alias("block_no"),
            "block.is_title",
            regexp_replace("block.text", r"\n\z", "").alias("block_text"),
        )
    )

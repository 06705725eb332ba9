"""End-to-end layout pipeline that converts booklet pages into cleaned lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    posexplode,
    posexplode_outer,
    when,
)

from folioflow.functions.booklets import is_noise
from folioflow.functions.glyphs import measure_legibility, repair_line
from folioflow.operators.file_order import page_order
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.layout.blocks import (
    split_block_lines,
    sort_in_reading_order,
    with_merged_ocr,
)
from folioflow.operators.layout.pages import (
    filter_booklet_pages,
    clear_decorative_diagram_labels,
    label_pages,
    page_text,
)
from folioflow.operators.layout.tables import with_placements, with_tables
from folioflow.operators.sequences import cumulative

TABLE_MARKER = " [[TABELA:%d]]"


def _apply_ocr_fallback(pages: DataFrame) -> DataFrame:
    """Add `is_ocr`. On illegible pages, replace `blocks` with the OCR output and clear `grids`."""
    ocr_blocks_sql = (
        "transform(merged_blocks, b -> struct(b.x0, b.y0, b.x1, b.y1, b.text))"
    )
    return (
        with_merged_ocr(pages)
        .withColumn("is_ocr", measure_legibility(page_text()).illegible)
        .withColumns(
            {
                "blocks": expr(f"IF(is_ocr, {ocr_blocks_sql}, blocks)"),
                "grids": expr("IF(is_ocr, array(), grids)"),
            }
        )
    )


def extract_layout_lines(
    pages: DataFrame, headers: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each booklet's repaired lines in reading order, excluding draft pages and noise.

    `headers` holds the running `header` of each file_id that has one; if `how` is 'inner', other
    files are dropped. Each table's text is replaced by one marker line, whose `table` column holds
    its markdown and table_text. `media` is the label of the line's page.
    """
    booklets = filter_booklet_pages(pages).drop("ocr_words")
    file_sequences = page_order(booklets)
    page_layouts = (
        booklets.transform(label_pages)
        .transform(_apply_ocr_fallback)
        .transform(sort_in_reading_order)
        .transform(with_tables)
        .transform(with_placements)
        .select("file_id", "page", "is_ocr", "is_draft", "media", "placements")
    )
    page_columns = ("file_id", "page", "is_ocr", "media", "header")
    lines = (
        clear_decorative_diagram_labels(
            skew_aware_join(page_layouts, headers, ["file_id"], "page", how),
            file_sequences,
        )
        .where("NOT is_draft")
        # With a non-outer explode, the optimizer would duplicate all page logic in a non-empty filter.
        .select(
            *page_columns, posexplode_outer("placements").alias("block_at", "block")
        )
        .where("block.table IS NULL OR block.is_first")
        .select(
            *page_columns,
            "block_at",
            expr(
                "IF(block.is_first, struct(block.table.markdown, block.table.table_text), NULL)"
            ).alias("table"),
            posexplode(
                split_block_lines(expr("IF(block.is_first, ' ', block.text)"))
            ).alias("line_at", "line"),
        )
    )
    repaired_lines = evaluate_once(lines, line=repair_line("line"))
    content_lines = repaired_lines.where(
        isnotnull("table") | ~is_noise("line", "header")
    ).drop("header")
    numbered_lines = file_sequences.then_by("block_at", "line_at").scan(
        content_lines,
        line_no=cumulative.count(),
        table_no=cumulative.count(isnotnull("table")),
    )
    table_marker = when(isnotnull("table"), format_string(TABLE_MARKER, "table_no"))
    return numbered_lines.select(
        "file_id",
        col("line_no").cast("int"),
        "page",
        coalesce(table_marker, "line").alias("line"),
        "is_ocr",
        "table",
        "media",
    )

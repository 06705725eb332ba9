"""Detect tables on booklet pages and the text blocks they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    format_string,
    inline_outer,
    least,
    length,
    lit,
    posexplode_outer,
    repeat,
    size,
    transform,
    translate,
    when,
)

from folioflow.functions.text import collapse_space, regex
from folioflow.operators.layout.pages import filter_booklet_pages

# Heuristics that distinguish a table from a frame drawn around a page or a question.
MIN_RULING_LINES = 4
MAX_PAGE_SHARE = 0.6
MAX_CELL_LENGTH = 160
_QUESTION_MENTION = regex(r"QUEST[ÃA]O\s*\d", ignore_case=True)

# A block belongs to a table if more than this fraction of its area overlaps the table.
MIN_OVERLAP = 0.6

_RULING_LINES = """filter(drawings, d ->
    d.y1 - d.y0 <= 2.5 AND d.x1 - d.x0 >= 40 OR d.x1 - d.x0 <= 2.5 AND d.y1 - d.y0 >= 20)"""

_OVERLAP = """greatest(least(b.x1, t.x1) - greatest(b.x0, t.x0), 0)
    * greatest(least(b.y1, t.y1) - greatest(b.y0, t.y0), 0)
    / greatest((b.x1 - b.x0) * (b.y1 - b.y0), 1)"""


def _clean_grid(grid: Column) -> Column:
    def clean_cell(cell: Column) -> Column:
        return collapse_space(translate(coalesce(cell, lit("")), "|", "/"))

    rows = transform(grid["cells"], lambda row: transform(row, clean_cell))
    return grid.withField(
        "cells", F.filter(rows, lambda row: array_join(row, "") != "")
    )


def _measure_grid(grid: Column) -> Column:
    rows = grid["cells"]
    column_count = array_max(transform(rows, size))
    non_empty_cells = array_remove(flatten(rows), "")
    return grid.withField("columns", column_count).withField("filled", non_empty_cells)


def _is_table(grid: Column) -> Column:
    row_count = size(grid["cells"])
    column_count = grid["columns"]
    non_empty_count = size(grid["filled"])
    contains_prose = exists(
        grid["filled"],
        lambda cell: (length(cell) > MAX_CELL_LENGTH) | cell.rlike(_QUESTION_MENTION),
    )
    is_dense = (non_empty_count >= 4) & (
        non_empty_count * 2 >= row_count * column_count
    )
    return (least(row_count, column_count) >= 2) & is_dense & ~contains_prose


def _render_grid(grid: Column) -> Column:
    column_count = grid["columns"]

    def render_markdown_row(row: Column, index: Column) -> Column:
        padding = repeat(lit("  |"), column_count - size(row))
        header_separator = when(
            index == 0, concat(lit("\n|"), repeat(lit("---|"), column_count))
        )
        return concat_ws(
            "",
            format_string("| %s |", array_join(row, " | ")),
            padding,
            header_separator,
        )

    return (
        grid.withField(
            "markdown", array_join(transform(grid["cells"], render_markdown_row), "\n")
        )
        .withField("table_text", array_join(grid["filled"], " "))
        .dropFields("cells", "columns", "filled")
    )


def with_tables(pages: DataFrame) -> DataFrame:
    """Add `tables`: grids detected as tables, with bounding box, grid_no, markdown and table_text."""
    candidates = expr(
        f"""IF(size(grids) > 0 AND size({_RULING_LINES}) >= {MIN_RULING_LINES}, grids, array())"""
    )
    numbered_grids = transform(
        candidates, lambda grid, index: grid.withField("grid_no", index + 1)
    )
    size_filtered_grids = expr(f"""filter(tables, g ->
            (g.x1 - g.x0) * (g.y1 - g.y0) <= {MAX_PAGE_SHARE}D * (width * height))""")
    tables = F.filter(
        transform(transform(size_filtered_grids, _clean_grid), _measure_grid), _is_table
    )
    return pages.withColumn("tables", numbered_grids).withColumn(
        "tables", transform(tables, _render_grid)
    )


def with_placements(pages: DataFrame) -> DataFrame:
    """Add `placements`: the text of each block and the first entry in `tables` that contains it.

    `table` and `overlap` are null for a block outside all tables; `is_first` marks the first block
    of each table.
    """
    table_matches_sql = f"""transform(blocks, b -> get(
        filter(
            transform(tables, t -> struct(t AS table, {_OVERLAP} AS overlap)),
            home -> home.overlap > {MIN_OVERLAP}D),
        0))"""
    placements_sql = """transform(homes, (home, i) -> struct(
        blocks[i].text AS text,
        home.table AS table,
        home.overlap AS overlap,
        home IS NOT NULL
            AND array_position(homes.table.grid_no, home.table.grid_no) = i + 1 AS is_first))"""
    return (
        pages.withColumn("homes", expr(table_matches_sql))
        .withColumn("placements", expr(placements_sql))
        .drop("homes")
    )


def extract_tables(pages: DataFrame) -> DataFrame:
    """Return one row per booklet table, rendered as Markdown and as searchable text."""
    return (
        with_tables(filter_booklet_pages(pages).where("size(grids) > 0"))
        .select("file_id", "page", inline_outer("tables"))
        .where("grid_no IS NOT NULL")
        .select("file_id", "page", "grid_no", "markdown", "table_text")
    )


def find_blocks_in_tables(pages: DataFrame) -> DataFrame:
    """Return one row per block that belongs to a table and must be excluded from the body text."""
    return (
        with_placements(
            with_tables(filter_booklet_pages(pages).where("size(grids) > 0"))
        )
        .select("file_id", "page", posexplode_outer("placements").alias("at", "block"))
        .where("block.table IS NOT NULL")
        .selectExpr(
            "file_id",
            "page",
            "at + 1 AS block_no",
            "block.table.grid_no",
            "block.overlap",
            "block.is_first",
        )
    )

"""Classify pages by legibility, draft status, media type and column layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, length, when

from folioflow.functions.booklets import MAX_DRAFT_LENGTH, has_draft_marker
from folioflow.functions.glyphs import measure_legibility
from folioflow.operators.file_order import page_order
from folioflow.operators.sequences import Sequences, overall

IMAGE = "imagem"
DIAGRAM = "diagrama_ou_tabela"

# An image must cover at least this fraction of the page. A diagram's solid shape count must be in
# this range: fewer indicates frames and ruling lines, more indicates a vector watermark. Diagrams
# that appear on nearly every page are treated as decorative.
MIN_IMAGE_SHARE = 0.03
DIAGRAM_SHAPES = (13, 80)
MAX_DIAGRAM_PAGES_PERCENT = 80

# The gutter search range, as percentages of page width, and the detection thresholds.
GUTTER_PERCENTS = (35, 65)
MIN_GUTTER_WORDS = 40
MIN_COLUMN_PERCENT = 25
MAX_CROSSING_PERCENT = 2


def filter_booklet_pages(pages: DataFrame) -> DataFrame:
    """Return booklet pages, excluding matrix pages."""
    return pages.where("kind = 'prova'")


def page_text() -> Column:
    """Concatenate a page's text-layer blocks into one string."""
    return array_join("blocks.text", "")


def assess_page_legibility(pages: DataFrame) -> DataFrame:
    """Flag pages that need OCR because of a broken font, and include the underlying counts."""
    metrics = measure_legibility("text")._asdict()
    return (
        pages.select("file_id", "page", page_text().alias("text"))
        .withColumns(metrics)
        .drop("text")
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Add `is_draft` and `media`, evaluating each page independently."""
    has_image = expr(f"""exists(images, i ->
            (i.x1 - i.x0) * (i.y1 - i.y0) >= {MIN_IMAGE_SHARE}D * (width * height))""")
    solid_shape_count = expr(
        """size(filter(drawings, d -> least(d.x1 - d.x0, d.y1 - d.y0) > 4
            AND (d.x1 - d.x0) * (d.y1 - d.y0) < width * height / 2))"""
    )
    text = page_text()
    media = when(has_image, IMAGE).when(
        solid_shape_count.between(*DIAGRAM_SHAPES), DIAGRAM
    )
    return pages.withColumn(
        "is_draft", (length(text) <= MAX_DRAFT_LENGTH) & has_draft_marker(text)
    ).withColumn("media", when(~col("is_draft"), media))


def clear_decorative_diagram_labels(
    labelled_pages: DataFrame, file_sequences: Sequences
) -> DataFrame:
    """Clear the diagram labels of files in which nearly every page has one."""
    is_diagram = col("media") == DIAGRAM
    pages_with_counts = file_sequences.scan(
        labelled_pages, pages=overall.count(), diagrams=overall.count(is_diagram)
    )
    is_decorative = col("diagrams") * 100 > col("pages") * MAX_DIAGRAM_PAGES_PERCENT
    media = when(~(is_diagram & is_decorative), col("media"))
    return pages_with_counts.withColumn("media", media).drop("pages", "diagrams")


def detect_page_media(pages: DataFrame) -> DataFrame:
    """Return the draft flag and media type (image or diagram, if any) of each booklet page."""
    booklets = filter_booklet_pages(pages)
    labelled_pages = label_pages(booklets).select(
        "file_id", "page", "is_draft", "media"
    )
    return clear_decorative_diagram_labels(labelled_pages, page_order(booklets))


def detect_page_gutters(pages: DataFrame) -> DataFrame:
    """Locate the gutter between each scanned page's two text columns; null for single-column pages.

    The gutter is the vertical line crossed by the fewest words that has more than
    `MIN_COLUMN_PERCENT` of the words on each side. Headers and footers span the page, so their
    words are excluded.
    """
    min_percent, max_percent = GUTTER_PERCENTS
    column_threshold_sql = f"size(body) * {MIN_COLUMN_PERCENT}"
    best_position_sql = f"""array_min(transform(
        filter(
            transform(sequence({min_percent}, {max_percent}), p -> struct(p AS percent, width * p / 100 AS x)),
            g -> 100 * size(filter(body, w -> w.x1 <= g.x)) > {column_threshold_sql}
                AND 100 * size(filter(body, w -> w.x0 >= g.x)) > {column_threshold_sql}),
        g -> struct(
            size(filter(body, w -> w.x0 < g.x AND g.x < w.x1)) AS crossing, g AS gutter)))"""
    has_gutter_sql = f"words >= {MIN_GUTTER_WORDS} AND 100 * best.crossing < words * {MAX_CROSSING_PERCENT}"
    return (
        pages.where("ocr_words IS NOT NULL")
        .withColumn(
            "body",
            expr(
                "filter(ocr_words, w -> w.y0 > 0.1D * height AND w.y0 < 0.92D * height)"
            ),
        )
        .selectExpr(
            "file_id", "page", "size(body) AS words", f"{best_position_sql} AS best"
        )
        .selectExpr(
            "file_id",
            "page",
            "words",
            f"IF({has_gutter_sql}, best.gutter.percent, NULL) AS gutter_percent",
            f"IF({has_gutter_sql}, best.gutter.x, NULL) AS gutter_x",
        )
    )

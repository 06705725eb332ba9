"""Queries on files decoded with page layout information."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.jobs.extraction import open_extraction
from folioflow.operators.layout import blocks, lines, matrices, pages, tables
from folioflow.sources.tables import read_table


def _read_exam_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_pages", spread=True)


def flag_illegible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that need OCR because their text layer uses a broken font."""
    return pages.assess_page_legibility(_read_exam_pages(spark, data_dir))


def classify_page_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag booklet pages that are drafts and those that contain an image or diagram."""
    return pages.detect_page_media(_read_exam_pages(spark, data_dir))


def detect_gutter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the gap between the text columns of each two-column scanned page."""
    return pages.detect_page_gutters(_read_exam_pages(spark, data_dir))


def tables_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cell grids that qualify as tables to Markdown and searchable text."""
    return tables.extract_tables(_read_exam_pages(spark, data_dir))


def overlap_blocks_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the text blocks that lie inside a table."""
    return tables.find_blocks_in_tables(_read_exam_pages(spark, data_dir))


def reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each booklet's text layer lines in reading order, left column first."""
    return blocks.extract_text_layer_lines(_read_exam_pages(spark, data_dir))


def merge_ocr_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR blocks, replacing misread headings with those from the text layer."""
    return blocks.explode_merged_ocr_blocks(_read_exam_pages(spark, data_dir))


def layout_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned booklet lines with table markers, falling back to OCR for broken fonts."""
    extraction = open_extraction(spark, data_dir)
    return lines.extract_layout_lines(extraction.pages, extraction.headers()).drop(
        "table", "media"
    )


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the items of each metadata matrix, with answer, competence, skill and topics."""
    return matrices.extract_matrix_rows(_read_exam_pages(spark, data_dir))


def split_matrix_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matrix row to the booklet version it describes."""
    return matrices.assign_matrix_versions(_read_exam_pages(spark, data_dir)).select(
        "file_id", "row_no", "version", "item", "gabarito"
    )

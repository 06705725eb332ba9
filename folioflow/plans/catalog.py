"""Queries on listing pages and the download folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from folioflow.jobs.extraction import open_extraction
from folioflow.jobs.manifest import write_manifest
from folioflow.operators.catalog import courses, files, links, manifest
from folioflow.sources.rules import read_rules
from folioflow.sources.tables import read_table
from folioflow.sources.workspace import make_scratch_path


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages", spread=True)


def _read_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_files")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract PDF links and their labels from each listing page."""
    return links.extract_links(_read_listing_pages(spark, data_dir)).drop("tab_year")


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each PDF link's kind, accessibility variant, booklet version, year and file name."""
    pdf_links = links.extract_links(_read_listing_pages(spark, data_dir))
    return links.classify_links(pdf_links).drop("tab_year", "rotulo")


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exam file manifest, with one classified entry per URL."""
    return write_manifest(
        _read_listing_pages(spark, data_dir), make_scratch_path(spark, "manifest")
    )


def pending_files(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    kinds: Sequence[str] = manifest.ALL_KINDS,
    variants: Sequence[str] = (links.NORMAL_VARIANT,),
) -> DataFrame:
    """Return manifest entries that match the filters and have not been downloaded yet."""
    entries = manifest.manifest_entries(_read_listing_pages(spark, data_dir))
    filtered_entries = manifest.filter_manifest(entries, year, kinds, variants)
    return manifest.pending_files(filtered_entries, _read_exam_files(spark, data_dir))


def manifest_size(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    kinds: Sequence[str] = manifest.ALL_KINDS,
) -> DataFrame:
    """Return the count and size of the manifest's normal-variant files, per year and overall."""
    entries = manifest.manifest_entries(_read_listing_pages(spark, data_dir))
    filtered_entries = manifest.filter_manifest(entries, year, kinds)
    return manifest.manifest_size(filtered_entries, _read_exam_files(spark, data_dir))


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the usable files in the download folder with their year and role."""
    return files.select_source_files(_read_exam_files(spark, data_dir)).drop("path")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build join keys for each file name: normalized name, slug and pairing tokens."""
    return files.build_name_join_keys(
        _read_exam_files(spark, data_dir), read_rules(spark, data_dir)
    )


def match_course_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose name matches a course in the registry."""
    return courses.match_registry(
        _read_exam_files(spark, data_dir), read_rules(spark, data_dir)
    )


def classify_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's subject area from its name."""
    return courses.classify_area(
        _read_exam_files(spark, data_dir), read_rules(spark, data_dir)
    )


def detect_running_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each booklet's most frequent page header, which identifies its course."""
    pages = read_table(spark, data_dir, "exam_pages")
    return courses.detect_running_headers(pages, read_rules(spark, data_dir))


def resolve_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each booklet's course, degree and area, and report the source of the match."""
    sources = files.select_source_files(_read_exam_files(spark, data_dir))
    booklets = sources.where(col("file_role") == files.BOOKLET)
    pages = read_table(spark, data_dir, "exam_pages")
    return courses.resolve_courses(booklets, pages, read_rules(spark, data_dir)).select(
        "file_id", "slug", "curso", "grau", "area", "origin"
    )


def pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booklet's answer key, rubric and matrix, or the reason none was matched."""
    return open_extraction(spark, data_dir).pairs()

"""Extract and classify PDF links from stored listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    when,
)

from folioflow.functions.markup import (
    extract_href,
    anchors,
    decode_attribute,
    decode_text,
    strip_tags,
)
from folioflow.functions.names import file_name
from folioflow.functions.text import collapse_space, regex, parse_int
from folioflow.operators.frames import evaluate_once
from folioflow.operators.sequences import Sequences, cumulative

PDF_LINK = r"\.pdf($|\?)"
NORMAL_VARIANT = "normal"

# File kind classification rules in priority order: (column, pattern, kind).
_KIND_RULES = (
    ("address", "/gabaritos/", "gabarito"),
    ("address", "/padrao_resposta/", "padrao"),
    ("address", "/provas/", "prova"),
    ("label", "padr", "padrao"),
    ("address", "padrao|/pr_|pad_resp|prd_", "padrao"),
    ("label", "gabarito", "gabarito"),
    ("address", r"_gb_|gab[^/]*\z", "gabarito"),
)

# Accessibility variants: read aloud, large print, sign language. Later entries take precedence.
_VARIANTS = ("ledor", "ampliada", "libras")

# Patterns that capture a booklet's version and year from its URL.
_VERSION_IN_URL = r"_(?:pv|gb|prova|gabarito)_?(\d+)\.pdf"
_YEAR_IN_URL = (r"/(20\d\d)/", r"/(20\d\d)_")

_URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def extract_links(pages: DataFrame, pattern: str = PDF_LINK) -> DataFrame:
    """Return page_id, tab_year, link_no, url and rotulo (label) for links whose href matches.

    Pages are scanned in the JVM. Only the short hrefs and labels of candidate links are sent to
    Python for HTML entity decoding. Numbering does not need to be split into blocks because all
    links on a page come from a single row.
    """
    href_pattern = regex(pattern, ignore_case=True)
    tags = pages.select(
        "page_id", "tab_year", posexplode(anchors("html")).alias("at", "anchor")
    )
    candidates = evaluate_once(tags, href=extract_href("anchor")).where(
        col("href").rlike(f"{href_pattern}|&")
    )
    links = evaluate_once(
        candidates,
        href=decode_attribute("href"),
        anchor=decode_text(strip_tags("anchor")),
    ).where(col("href").rlike(href_pattern))
    numbered = Sequences(["page_id"], ["at"]).scan(links, link_no=cumulative.count())
    return numbered.select(
        "page_id",
        "tab_year",
        col("link_no").cast("int"),
        expr("replace(href, 'http://', 'https://') AS url"),
        collapse_space("anchor").alias("rotulo"),
    )


def _extract_number(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, regex(pattern), 1), lit(""))


def classify_links(links: DataFrame) -> DataFrame:
    """Add tipo (kind), variante, versao (booklet version), ano (year) and arquivo (file name).

    A year in the URL takes precedence over the listing page's year.
    """
    kinds = (
        when(col(column).rlike(pattern), kind) for column, pattern, kind in _KIND_RULES
    )
    search_text = concat_ws(" ", "label", "address")
    variants = (when(search_text.contains(name), name) for name in reversed(_VARIANTS))
    version = coalesce(
        _extract_number("address", _VERSION_IN_URL),
        _extract_number("label", r"(\d+)\z"),
    )
    years = (parse_int(_extract_number("url", pattern)) for pattern in _YEAR_IN_URL)
    return links.withColumns(
        {"address": lower("url"), "label": lower("rotulo")}
    ).select(
        *links.columns,
        coalesce(*kinds, lit("prova")).alias("tipo"),
        coalesce(*variants, lit(NORMAL_VARIANT)).alias("variante"),
        parse_int(version).alias("versao"),
        coalesce(*years, "tab_year").alias("ano"),
        file_name(regexp_extract("url", _URL_PATH, 1)).alias("arquivo"),
    )

"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Line frequency is computed per host, so the same line can be boilerplate on one host and content
on another.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    try_parse_url,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from folioflow.functions import ColumnOrName
from folioflow.functions.values import as_column
from folioflow.llm.batches import make_row_udf
from folioflow.llm.documents import text_bytes
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate.

    A line must appear on more than `max_ratio` of a host's pages and on at least `min_pages` pages.
    Without the second condition, every line of a host with few pages would count as boilerplate.
    """

    max_ratio: float = 0.02
    min_pages: int = 5


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, for inputs without a host column."""
    return lower(try_parse_url(url, lit("HOST")))


def find_boilerplate_lines(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Return each boilerplate line's `host`, `line_hash`, page count (`pages`) and page `ratio`.

    Text is split on newlines, and lines are compared after trimming ASCII whitespace. Blank lines
    are never boilerplate. Identical pages are deduplicated per host, so repeated fetches do not
    turn a page into boilerplate. Null and empty hosts are grouped as a single host.
    """
    hashes = make_row_udf(_distinct_line_hashes, "ARRAY<BIGINT>")(text_bytes())
    pages = materialize(
        docs.select(
            _host_key(host), xxhash64(text_bytes()).alias("page"), hashes.alias("lines")
        )
        .distinct()
        .drop("page")
    )
    host_page_counts = materialize(
        pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    repeated_lines = (
        pages.select("host", explode("lines").alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= rule.min_pages)
    )
    return (
        skew_aware_join(
            repeated_lines, host_page_counts, ["host"], "line_hash", "inner"
        )
        .select("host", "line_hash", "pages", expr("pages / host_pages").alias("ratio"))
        .where(col("ratio") > rule.max_ratio)
    )


def remove_boilerplate(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Remove the lines identified by `find_boilerplate_lines` from each row's `text`.

    Adds or replaces `n_lines` and `n_dropped`, and preserves all other columns. Remaining lines
    keep their order, whitespace and duplicates. Null text stays null, and a page containing only
    boilerplate becomes empty. Long texts are not truncated, duplicate rows are cleaned identically,
    and empty input produces empty output.
    """
    # Regardless of host size, its hash list is bounded by average lines per page / max_ratio.
    grouped_lines = find_boilerplate_lines(docs, host, rule).groupBy("host")
    hashes_by_host = materialize(
        grouped_lines.agg(collect_list("line_hash").alias("unwanted"))
    )
    rows = docs.select(_host_key(host), struct("*").alias("row"))
    rows = skew_aware_join(
        rows, hashes_by_host, ["host"], spread_by="row.doc_id, row.text"
    )
    remove_lines_udf = make_row_udf(
        _remove_lines, "text BINARY, n_lines BIGINT, n_dropped BIGINT"
    )
    cleaned_row = (
        col("row")
        .withField("text", when(isnotnull("row.text"), col("cut.text").cast("string")))
        .withField("n_lines", col("cut.n_lines"))
        .withField("n_dropped", col("cut.n_dropped"))
    )
    processed = evaluate_once(
        rows, cut=remove_lines_udf(text_bytes("row.text"), "unwanted")
    )
    return processed.select(cleaned_row.alias("row")).select("row.*")


def _host_key(host: ColumnOrName) -> Column:
    return coalesce(as_column(host).cast("string"), lit("")).alias("host")


def _line_hash(line: bytes) -> int:
    return int.from_bytes(xxh3_64_digest(line.strip()), signed=True)


def _distinct_line_hashes(text: bytes) -> list[int]:
    return sorted({_line_hash(line) for line in text.split(b"\n") if line.strip()})


def _remove_lines(text: bytes, hashes: list[int] | None) -> tuple[bytes, int, int]:
    lines = text.split(b"\n") if text else []
    boilerplate_hashes = set(hashes or ())
    content_lines = [
        line for line in lines if _line_hash(line) not in boilerplate_hashes
    ]
    return b"\n".join(content_lines), len(lines), len(lines) - len(content_lines)

"""Build the exam file manifest, with one entry per URL, and find pending downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from folioflow.operators.catalog.links import (
    NORMAL_VARIANT,
    classify_links,
    extract_links,
)

ALL_KINDS = ("prova", "gabarito", "padrao")


def manifest_entries(pages: DataFrame) -> DataFrame:
    """Return the classified PDF links from the listing pages, deduplicated by URL.

    Pages are ordered by year descending, and the first link supplies the file metadata. If any link
    lists the file as the normal variant, the entry uses that link's variant and label.
    """
    links = classify_links(extract_links(pages)).withColumns(
        {
            "seen": expr("struct(-tab_year AS recency, page_id, link_no)"),
            "is_special": col("variante") != NORMAL_VARIANT,
        }
    )
    return (
        links.groupBy("url")
        .agg(
            expr("min_by(struct(ano, tipo, versao, arquivo), seen) AS file"),
            expr(
                "min_by(struct(variante, rotulo), struct(is_special, seen)) AS edition"
            ),
        )
        .select("url", "file.*", "edition.*")
        .select("url", "ano", "tipo", "variante", "versao", "rotulo", "arquivo")
    )


def filter_manifest(
    manifest: DataFrame,
    year: int | None = None,
    kinds: Sequence[str] = ALL_KINDS,
    variants: Sequence[str] = (NORMAL_VARIANT,),
) -> DataFrame:
    """Filter entries by year, kind and variant, and add their download `target_path`."""
    entries = manifest.where(col("tipo").isin(*kinds) & col("variante").isin(*variants))
    if year is not None:
        entries = entries.where(col("ano") == year)
    return entries.withColumn("target_path", concat_ws("/", "ano", "tipo", "arquivo"))


def pending_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the manifest entries that are not yet in the download folder."""
    downloaded = files.selectExpr("path AS target_path")
    return entries.join(downloaded, "target_path", "left_anti").select(
        "url", "ano", "tipo", "target_path"
    )


def manifest_size(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file count and total size per year, plus a grand total row with a null year."""
    sizes = files.selectExpr("path AS target_path", "size_bytes")
    yearly_totals = (
        entries.join(sizes, "target_path", "left")
        .groupBy("ano")
        .agg(
            expr("count(*) AS files"),
            expr("count_if(size_bytes IS NULL) AS unknown_sizes"),
            expr("sum(size_bytes) AS total_bytes"),
        )
    )
    metric_columns = yearly_totals.columns[1:]
    grand_total = yearly_totals.agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return (
        yearly_totals.unionByName(grand_total, allowMissingColumns=True)
        .fillna(0, metric_columns)
        .withColumn("megabytes", col("total_bytes") / 1_000_000)
    )

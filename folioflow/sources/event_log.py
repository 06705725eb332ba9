"""Readers for the raw shop log: a text archive partitioned by arrival date, and a live feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    monotonically_increasing_id,
    octet_length,
    row_number,
    when,
)

from folioflow.sources.filesystem import child_names
from folioflow.sources.tables import FILES_PER_BATCH, create_file_stream_reader

ARRIVAL_DATE = "arrival_date"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read the log files in `inbox_dir` as a stream of (line, arrived_at).

    `arrived_at` is the file modification time, so a replayed batch lands in the same partition.
    """
    lines = create_file_stream_reader(spark, files_per_batch).text(inbox_dir)
    return lines.selectExpr(
        "value AS line", "_metadata.file_modification_time AS arrived_at"
    )


def list_archive_dates(spark: SparkSession, archive_dir: str) -> list[date]:
    """List the archive's partition dates, oldest first."""
    prefix = f"{ARRIVAL_DATE}="
    partition_names = [
        name for name in child_names(spark, archive_dir) if name.startswith(prefix)
    ]
    return [date.fromisoformat(name.removeprefix(prefix)) for name in partition_names]


def read_archive(
    spark: SparkSession, archive_dir: str, skip_unreadable: bool = False
) -> DataFrame:
    """Read the archived lines with their arrival date. Filtering on it prunes partitions."""
    if not list_archive_dates(spark, archive_dir):
        return spark.range(0).selectExpr(
            "'' AS line", f"CAST(NULL AS DATE) AS {ARRIVAL_DATE}"
        )
    return (
        spark.read.schema(f"line STRING, {ARRIVAL_DATE} STRING")
        .options(ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable)
        .text(archive_dir)
        .selectExpr("line", f"CAST({ARRIVAL_DATE} AS DATE) AS {ARRIVAL_DATE}")
    )


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the lines currently in the live feed as a batch DataFrame."""
    return spark.read.schema("line STRING").text(feed_dir)


def restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the byte order marks stripped from the output of `read_archive` or `read_feed`.

    Hadoop strips a file's leading U+FEFF. That is fine for parsing, but audits need the exact
    lines. Every landed line ends in one newline, so the file size reveals a stripped BOM.
    """
    if not lines.inputFiles():
        return lines
    lines_with_metadata = lines.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    )
    read_bytes = F.sum(octet_length("line") + 1).alias("read_bytes")
    file_sizes = lines_with_metadata.groupBy("file_path", "file_size").agg(read_bytes)
    bom_files = file_sizes.where(
        f"file_size - read_bytes = {len(_BYTE_ORDER_MARK.encode())}"
    )
    if bom_files.isEmpty():
        return lines
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "at")
    bom_prefix = when(row_number().over(file_window) == 1, _BYTE_ORDER_MARK).otherwise(
        ""
    )
    restored_lines = (
        lines_with_metadata.withColumn("at", monotonically_increasing_id())
        .join(bom_files, "file_path", "left_semi")
        .withColumn("line", concat(bom_prefix, "line"))
    )
    unchanged_lines = lines_with_metadata.join(bom_files, "file_path", "left_anti")
    return unchanged_lines.select(lines.columns).union(
        restored_lines.select(lines.columns)
    )


def read_feed_stream(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read the live feed's lines as a stream. Files prefixed with '_' are still being written."""
    return create_file_stream_reader(spark, files_per_batch).text(feed_dir).toDF("line")

"""Schemas and I/O for the input tables, stored as `<table>.parquet` in a single directory."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from folioflow.sources.document_schema import DOCUMENT_SCHEMA
from folioflow.sources.filesystem import get_disk_usage

_BBOX_FIELDS = "x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE"
_BBOX_ARRAY_TYPE = f"ARRAY<STRUCT<{_BBOX_FIELDS}>>"
_TEXT_BOX_ARRAY_TYPE = f"ARRAY<STRUCT<{_BBOX_FIELDS}, text STRING>>"

SCHEMAS = {
    "shop_events": (
        "event_id STRING, event_ts TIMESTAMP, user_id BIGINT, product_id BIGINT,"
        " product_name STRING, category STRING, action STRING, price DOUBLE,"
        " delivery_status STRING, arrived_at TIMESTAMP"
    ),
    "shop_log": "line_id BIGINT, arrived_at TIMESTAMP, line STRING",
    "listing_pages": "page_id BIGINT, tab_year INT, url STRING, html STRING",
    "exam_files": "file_id BIGINT, path STRING, size_bytes BIGINT",
    "exam_pages": (
        "file_id BIGINT, kind STRING, page INT, width DOUBLE, height DOUBLE,"
        f" blocks {_TEXT_BOX_ARRAY_TYPE}, ocr_blocks {_TEXT_BOX_ARRAY_TYPE}, ocr_words {_TEXT_BOX_ARRAY_TYPE},"
        f" images {_BBOX_ARRAY_TYPE}, drawings {_BBOX_ARRAY_TYPE},"
        f" grids ARRAY<STRUCT<{_BBOX_FIELDS}, cells ARRAY<ARRAY<STRING>>>>"
    ),
    "exam_lines": "file_id BIGINT, kind STRING, line_no INT, page INT, line STRING, is_ocr BOOLEAN",
    "questions": DOCUMENT_SCHEMA.columns,
    "question_feed": (
        "message_id BIGINT, topic STRING, partition_no INT, offset_no BIGINT, sent_at TIMESTAMP,"
        " msg_key STRING, payload STRING"
    ),
    "api_log": (
        "request_id BIGINT, ts TIMESTAMP, user_id BIGINT, user_role STRING, op STRING,"
        " question_id STRING, run_no INT, scenario STRING, latency_ms DOUBLE, status INT,"
        " cache_hit BOOLEAN"
    ),
    "metric_samples": "metric STRING, instance STRING, label STRING, ts TIMESTAMP, value DOUBLE",
    "searches": (
        "search_id BIGINT, user_role STRING, q STRING, area ARRAY<STRING>, curso ARRAY<STRING>,"
        " ano ARRAY<INT>, tipo_questao ARRAY<STRING>, componente ARRAY<STRING>,"
        " competencias ARRAY<STRING>, objetos_conhecimento ARRAY<STRING>,"
        " include_annulled BOOLEAN, page_no INT, page_size INT"
    ),
    "text_rules": (
        "rule_id BIGINT, kind STRING, term STRING, target STRING, curso STRING, grau STRING,"
        " area STRING"
    ),
}

# Key columns for tables whose first column does not uniquely identify a row.
_COMPOSITE_KEYS = {
    "exam_pages": ("file_id", "page"),
    "exam_lines": ("file_id", "line_no"),
    "metric_samples": ("metric", "instance", "label", "ts"),
}

FILES_PER_BATCH = 1_000

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def _repartition_small_table(
    df: DataFrame, data_dir: str, table_name: str
) -> DataFrame:
    """Repartition a table that has too few row groups to use the cluster's cores.

    Each Parquet row group is read by a single task. Larger tables already have enough parallelism
    and skip this shuffle.
    """
    spark = df.sparkSession
    usage = get_disk_usage(spark, _table_path(data_dir, table_name))
    num_row_groups = max(usage.files, math.ceil(usage.size_bytes / _ROW_GROUP_BYTES), 1)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, usage.size_bytes // _MIN_BYTES_PER_TASK
    )
    key_columns = _COMPOSITE_KEYS.get(table_name, df.columns[:1])
    return (
        df.repartition(num_partitions, *key_columns)
        if num_partitions >= 2 * num_row_groups
        else df
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spread: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table. Set `spread` to repartition across cores for expensive per-row work.

    `schema` is required for tables not declared in `SCHEMAS`.
    """
    df = spark.read.schema(schema or SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )
    return _repartition_small_table(df, data_dir, table_name) if spread else df


def write_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write an input table with its declared schema. The table must not already exist."""
    conformed_df = df.to(StructType.fromDDL(SCHEMAS[table_name]))
    conformed_df.write.parquet(_table_path(data_dir, table_name))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that limits files per micro-batch, oldest first. None means no limit."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch or 2**31 - 1)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        SCHEMAS[table_name]
    )
    # Use a glob: a table may be a single file, but file streams accept only directories or globs.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    stream_df = reader.parquet(_table_path(escaped_dir, f"{{{table_name}}}"))
    return (
        _repartition_small_table(stream_df, data_dir, table_name)
        if spread
        else stream_df
    )

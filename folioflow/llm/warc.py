"""Read and write WARC archives as a chunk table, keyed by record id and chunk number.

Payloads of any size pass through Spark in bounded chunks, with the digest computed incrementally.
Tasks stream the files through Arrow's file systems, so a folder may be on a shared mount, HDFS, S3
or Google Cloud Storage.
"""

import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_filter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioflow.llm.warc_format import Chunk, read_records, write_record
from folioflow.sources.filesystem import qualify_path, child_names
from folioflow.sources.workspace import materialize

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28

CHUNK_SCHEMA = (
    "archive STRING, record_id STRING, chunk_no INT, headers MAP<STRING, STRING>, http_head BINARY,"
    " data BINARY, payload_bytes BIGINT, payload_digest STRING, is_last BOOLEAN, intact BOOLEAN"
)

_BATCH_BYTES = 1 << 23
_BATCH_ROWS = 2_000


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    in_order: bool = False,
) -> DataFrame:
    """Write a chunk table to a new folder of `.warc.gz` files; return paths and record counts.

    `chunks` has the columns of a `Chunk`; null headers are omitted. Set `in_order` to skip the
    shuffle if each record's chunks are already contiguous and sorted within a partition. Files
    roll over at `archive_bytes` and are renamed from a temporary path only once complete, so task
    retries do not produce partial or duplicate archives.
    """
    spark = chunks.sparkSession
    if child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    df = chunks.select(
        "record_id",
        "chunk_no",
        map_filter("headers", lambda _, value: value.isNotNull()).alias("headers"),
        *(coalesce(name, lit(b"")).alias(name) for name in ("http_head", "data")),
    )
    if not in_order:
        df = df.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    write = partial(_write_partition, qualify_path(spark, folder), archive_bytes)
    return materialize(df.mapInArrow(write, "archive STRING, records BIGINT"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's `.warc` and `.warc.gz` file paths in an `archive` column."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select(
        col("path").alias("archive")
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in the `archive` column into a chunk table, using roughly one task per file.

    Each row has its `archive` path and the fields of `Chunk` and `PayloadProgress`, so filtering on
    `is_last` gives per-record totals without aggregation. A truncated or corrupt file fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1.")
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    paths = archives.select("archive").dropna().distinct()
    read = partial(_read_partition, to_arrow_schema(schema), chunk_bytes)
    return paths.repartitionByRange(max(paths.count(), 1), "archive").mapInArrow(
        read, schema
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for record_id, chunk_no, headers, http_head, data in zip(*batch.columns):
            fields = dict(
                zip(*(array.to_pylist() for array in headers.values.flatten()))
            )
            yield Chunk(
                record_id.as_py(),
                chunk_no.as_py(),
                fields,
                http_head.as_py(),
                data.as_py(),
            )


def _write_partition(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = _resolve_filesystem(folder)
    records = (
        chunks for _, chunks in groupby(_iter_chunks(batches), attrgetter("record_id"))
    )
    for file_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05}-{file_index:04}.warc.gz"
        temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            record_count = 0
            for chunks in chain([first_record], records):
                write_record(stream, chunks)
                record_count += 1
                if stream.tell() >= archive_bytes:
                    break
        filesystem.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "records": [record_count]}
        )


def _read_partition(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        filesystem, path = _resolve_filesystem(archive)
        with io.BufferedReader(
            filesystem.open_input_stream(path), CHUNK_BYTES
        ) as stream:
            for chunk, progress in read_records(stream, chunk_bytes):
                rows.append((archive, *chunk, *progress))
                buffered_bytes += len(chunk.http_head) + len(chunk.data)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    yield to_record_batch(rows)

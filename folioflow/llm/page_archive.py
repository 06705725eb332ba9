"""Archive crawled pages as WARC files with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    map_filter,
    map_from_arrays,
    map_values,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from folioflow.functions.values import bind
from folioflow.llm.documents import text_bytes
from folioflow.llm.warc import ARCHIVE_BYTES, CHUNK_BYTES, write_archives
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key
from folioflow.sources.workspace import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a WARC record for each page (`page_id`, `url`, `html`) and return the archive listing.

    Among pages sharing a payload of at least `min_revisit_bytes` bytes, the one with the smallest
    ID becomes a response record and the rest become revisit records referencing it. Null IDs sort
    last, and ties are broken by record ID. Rows identical in all three columns are deduplicated.

    Null HTML becomes an empty payload. Null or empty URLs are written as `about:blank`, and control
    characters are stripped from URLs. Records are timestamped with `captured_at` (default: now).
    Large pages are written in chunks, other columns are ignored, and empty input writes no files.
    """
    records = (
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            text_bytes("html").alias("payload"),
        )
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to crafted collisions.
        .withColumn("content", sha2("payload", 256)).withColumn(
            "record_id", _record_id()
        )
    )
    metadata = materialize(
        records.withColumn("size", length("payload")).drop("payload")
    )
    originals = materialize(
        _find_original_records(metadata.where(col("size") >= min_revisit_bytes))
    )
    revisit_target = when(
        col("original.record_id") != col("record_id"), col("original")
    )
    warc_records = skew_aware_join(
        records, originals, ["content"], spread_by="record_id"
    ).select(
        "record_id",
        "page_id",
        "url",
        revisit_target.alias("original"),
        sha1("payload").alias("sha1"),
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(revisit_target.isNull(), col("payload"))
        .otherwise(lit(b""))
        .alias("payload"),
    )
    if not metadata.groupBy("record_id").count().where("count > 1").isEmpty():
        warc_records = first_per_key(warc_records, ["record_id"], ["page_id"])
    payload_chunks = bind(
        col("payload"), lambda payload: _split_payload(payload, chunk_bytes)
    )
    chunks = evaluate_once(
        warc_records, headers=_build_headers(captured_at or datetime.now(UTC))
    ).select(
        "record_id",
        "headers",
        "http_head",
        posexplode(payload_chunks).alias("chunk_no", "data"),
    )
    return write_archives(chunks, output_dir, archive_bytes, in_order=True)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarize a chunk table as one row per response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and
    `url`. Size and digest describe the bytes actually read. A revisit inherits both from its
    response, whose page ID is `refers_to`. All three are null if that response is not in the table.
    """
    records = materialize(
        chunks.where("is_last").select(
            _get_header(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            _get_header("WARC-Type").alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            _get_header("WARC-Target-URI").alias("url"),
            coalesce(_get_header("WARC-Refers-To"), "record_id").alias("response_id"),
            xxhash64("record_id").alias("record_hash"),
        )
    )
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = records.where("record_type = 'revisit'").drop(*payloads.columns[1:])
    resolved = skew_aware_join(
        revisits, payloads, ["response_id"], spread_by="record_hash"
    )
    return responses.unionByName(resolved).drop("response_id", "record_hash")


def _get_header(name: str) -> Column:
    """Look up a WARC header value by case-insensitive name."""
    matching_headers = map_filter("headers", lambda key, _: lower(key) == name.lower())
    return get(map_values(matching_headers), 0)


def _find_original_records(metadata: DataFrame) -> DataFrame:
    """Select the canonical record that stores each duplicated payload."""
    record = struct(
        isnull("page_id").alias("unnumbered"), "page_id", "record_id", "url"
    )
    return (
        metadata.groupBy("content")
        .agg(F.min(record).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    """Split a payload into chunks before exploding, to avoid copying all of it into every row."""
    starts = sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_bytes))
    return transform(starts, lambda start: substring(payload, start, chunk_bytes))


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the row, so task retries produce the same IDs."""
    digest = sha2(to_json(struct("page_id", "url", "content")), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _target_uri(url_col: str) -> Column:
    cleaned = regexp_replace(url_col, r"\p{Cntrl}", "")
    return when(cleaned != "", cleaned).otherwise("about:blank")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every 10 hex digits to 8 Base32 digits."""
    groups = (
        lpad(conv(substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _build_headers(captured_at: datetime) -> Column:
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = isnotnull("original")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length("http_head").cast("long") + length("payload")).cast(
            "string"
        ),
    }
    return map_from_arrays(lit(list(fields)), array(*fields.values()))

"""Tests for WARC round trips and interoperability with other tools. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
import zlib

import pytest
from pyspark.errors import PythonException

from folioflow.llm import queries, sql
from folioflow.llm.page_archive import archive_pages, summarize_archived_pages
from folioflow.llm.tables import SCHEMAS
from folioflow.llm.warc import list_archives, read_archives, write_archives
from folioflow.llm.warc_format import Chunk, read_records, write_record
from tests.llm.support import generate_text, run_sql, with_conflicting_columns
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import simulate_large_tables
from tests.support.tables import group_rows

LARGE_TEXT = generate_text("big", 40_000)
INJECTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀"
PAGES = [
    (1, "http://a.example/é\r\nWARC-Type: revisit", INJECTED_WARC_HEADER),
    (3, None, None),
    (2, "", ""),
    (5, "http://b.example/", LARGE_TEXT),
    (4, "http://c.example/", LARGE_TEXT),
    (4, "http://c.example/", LARGE_TEXT),
    (None, "http://d.example/", LARGE_TEXT),
    *((page_id, "http://hot.example/", "hot") for page_id in range(10, 60)),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x:1>\r\nX-Folded: a\r\n b\r\n"
    b"X-Twice: 1\r\nX-Twice: 2\r\nwarc-payload-digest: sha1:WRONG\r\ncontent-length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected_pages(min_bytes):
    for page_id, _, html in set(PAGES):
        payload = (html or "").encode()
        first_id = min(
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        )
        revisit = (
            ("revisit", first_id)
            if page_id != first_id and len(payload) >= min_bytes
            else None
        )
        yield page_id, len(payload), digest(payload), *(revisit or ("response", None))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "my crawl"
    pages_df = with_conflicting_columns(create_df(SCHEMAS["pages"], PAGES))
    archive_pages(pages_df, str(path), chunk_bytes=10_001, archive_bytes=8_000)
    return path


def test_round_trip_matches_sql_on_sample(spark, sample):
    rows = collect_rows(queries.warc_round_trip(spark, str(sample)))
    assert_same_rows(rows, run_sql(sample, sql.WARC_ROUND_TRIP))


def test_deduplicates_identical_payloads(spark, folder):
    summary_df = summarize_archived_pages(
        read_archives(list_archives(spark, str(folder)))
    )
    assert_same_rows(collect_rows(summary_df.drop("url")), expected_pages(0))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(SCHEMAS["pages"], set(PAGES))
    with simulate_large_tables(spark):
        archives_df = archive_pages(pages_df, str(tmp_path), min_revisit_bytes=3)
        actual = collect_rows(
            summarize_archived_pages(read_archives(archives_df)).drop("url")
        )
    assert_same_rows(actual, expected_pages(3))


def test_chunks_have_cumulative_digests_and_reassemble_into_payloads(spark, folder):
    rows = read_archives(
        list_archives(spark, str(folder)), chunk_bytes=50_000
    ).collect()
    payloads = set()
    for chunks in group_rows(
        rows, lambda row: row.record_id, lambda row: row.chunk_no
    ).values():
        payload = b""
        for chunk in chunks:
            payload += chunk.data
            assert len(chunk.data) <= 50_000 and chunk.is_last == (chunk is chunks[-1])
            assert (chunk.payload_bytes, chunk.payload_digest) == (
                len(payload),
                digest(payload),
            )
        assert chunk.intact is (
            True if chunk.headers["WARC-Type"] == "response" else None
        )
        payloads.add(payload.decode())
    assert payloads == {html or "" for _, _, html in PAGES}


def test_each_record_is_a_well_formed_gzip_member(folder):
    record_ids = []
    for file in folder.iterdir():
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and len(fields) == len(lines)
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT[\d:]{8}Z", fields["WARC-Date"])
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
            record_ids.append(fields["WARC-Record-ID"])
            remaining = decompressor.unused_data
    assert len(record_ids) == len(set(record_ids)) == len(set(PAGES))
    assert len(list(folder.iterdir())) > 2


def test_repartitioned_chunks_round_trip(spark, folder, tmp_path):
    chunks_df = read_archives(list_archives(spark, str(folder)))
    copied_df = read_archives(
        write_archives(chunks_df.repartition(3), str(tmp_path / "copy"))
    )
    assert_same_rows(
        collect_rows(copied_df.drop("archive")), collect_rows(chunks_df.drop("archive"))
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(tmp_path / "copy"))
    with pytest.raises(PythonException, match="has chunk 2 for 1"):
        write_archives(chunks_df.where("chunk_no != 1"), str(tmp_path / "gap"))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    data, num_chunks = bytes(2**16), 1_000
    headers = {
        "WARC-Record-ID": "<urn:x:1>",
        "Content-Length": str(len(data) * num_chunks),
    }
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as stream:
        write_record(
            stream,
            (Chunk("<urn:x:1>", i, headers, b"", data) for i in range(num_chunks)),
        )
    with gzip.open(tmp_path / "large.warc.gz") as stream:
        sizes = [
            progress.payload_bytes for _, progress in read_records(stream, len(data))
        ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == len(data) * num_chunks > 20 * peak


def test_page_with_thousands_of_chunks_round_trips(spark, tmp_path):
    html_expr = "repeat('<p>é</p>', id * 3000000) AS html"
    pages_df = spark.range(1, 2).selectExpr("id AS page_id", "'' AS url", html_expr)
    summary_df = summarize_archived_pages(
        read_archives(archive_pages(pages_df, str(tmp_path), chunk_bytes=8_192))
    )
    payload = "<p>é</p>".encode() * 3_000_000
    assert collect_rows(summary_df.drop("url")) == [
        (1, len(payload), digest(payload), "response", None)
    ]


def test_reads_third_party_records():
    ((chunk, progress),) = read_records(io.BytesIO(THIRD_PARTY_WARC), 100)
    assert (chunk.record_id, chunk.data, progress.intact) == (
        "<urn:x:1>",
        b"hello",
        False,
    )
    assert (chunk.headers["X-Folded"], chunk.headers["X-Twice"]) == ("a b", "1\n2")


def test_third_party_revisits_resolve_to_referenced_response(spark, tmp_path):
    revisit = b"WARC/1.0\r\nWARC-TYPE: revisit\r\nwarc-refers-to: %s\r\ncontent-length: 0\r\n\r\n"
    records = [
        THIRD_PARTY_WARC.replace(b"resource", b"response"),
        revisit % b"<urn:x:1>",
        revisit % b"<?>",
    ]
    (tmp_path / "other.warc").write_bytes(b"".join(records))
    summary_df = summarize_archived_pages(
        read_archives(list_archives(spark, str(tmp_path)))
    )
    expected = [("response", 5), ("revisit", 5), ("revisit", None)]
    assert_same_rows(
        collect_rows(summary_df.select("record_type", "payload_bytes")), expected
    )


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:40], b"<html>" + THIRD_PARTY_WARC],
)
def test_corrupt_archives_raise_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged), 100))

"""Stream WARC 1.1 records (ISO 28500) in chunks, without loading whole records into memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEAD_BYTES = 1 << 20
_GZIP_LEVEL = 3


class Chunk(NamedTuple):
    """A chunk of a record's payload. A record without a payload has one empty chunk.

    `headers` holds the record's WARC fields, with the values of a repeated field on separate lines.
    `http_head` holds the start line and headers that precede the payload of an HTTP message.
    """

    record_id: str
    chunk_no: int
    headers: dict[str, str]
    http_head: bytes
    data: bytes


class PayloadProgress(NamedTuple):
    """The cumulative payload size and base32 SHA-1 digest at the end of a chunk.

    On the last chunk, `intact` indicates whether the digest matches the record's declared digest.
    It is None on earlier chunks, for revisit records and when no SHA-1 payload digest is declared.
    """

    payload_bytes: int
    payload_digest: str
    is_last: bool
    intact: bool | None


def write_record(stream: BinaryIO, chunks: Iterator[Chunk]) -> None:
    """Write a record as its own gzip member, validating length and digest against its headers."""
    first = next(chunks)
    header_lines = (
        f"{name}: {value}\r\n"
        for name, values in first.headers.items()
        for value in values.replace("\r", "").split("\n")
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    stream.write(
        compressor.compress(
            _VERSION + "".join(header_lines).encode() + b"\r\n" + first.http_head
        )
    )
    size, sha1 = len(first.http_head), hashlib.sha1()
    for expected_no, chunk in enumerate(chain([first], chunks)):
        if chunk.chunk_no != expected_no:
            raise ValueError(
                f"{first.record_id} has chunk {chunk.chunk_no} for {expected_no}."
            )
        size += len(chunk.data)
        sha1.update(chunk.data)
        stream.write(compressor.compress(chunk.data))
    lower_headers = _lowercase_header_names(first.headers)
    if (
        size != int(lower_headers["content-length"])
        or _digest_matches(lower_headers, sha1.digest()) is False
    ):
        raise ValueError(
            f"The chunks of {first.record_id} are not what its headers declare."
        )
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, PayloadProgress]]:
    """Yield all record chunks in an uncompressed stream. Raise `ValueError` on invalid framing."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")


def _read_record(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, PayloadProgress]]:
    headers = _parse_fields(_read_head(stream, _MAX_HEAD_BYTES))
    lower_headers = _lowercase_header_names(headers)
    record_id = lower_headers.get("warc-record-id")
    if not lower_headers.get("content-length", "").isdecimal():
        raise ValueError(f"Record {record_id} does not state its length.")
    block_bytes = int(lower_headers["content-length"])
    is_http = lower_headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(block_bytes, _MAX_HEAD_BYTES)) if is_http else b""
    )
    total_bytes = block_bytes - len(http_head)
    bytes_read = 0
    sha1 = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, total_bytes - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise ValueError(f"The archive ends inside record {record_id}.")
        bytes_read += read_size
        sha1.update(data)
        intact = (
            _digest_matches(lower_headers, sha1.digest())
            if bytes_read == total_bytes
            else None
        )
        progress = PayloadProgress(
            bytes_read,
            base64.b32encode(sha1.digest()).decode(),
            bytes_read == total_bytes,
            intact,
        )
        yield Chunk(record_id, chunk_no, headers, http_head, data), progress
        if progress.is_last:
            return


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, consuming at most `limit` bytes."""
    head = bytearray()
    while line := stream.readline(limit - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    unfolded = (
        head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    for line in unfolded.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name] = (
                f"{fields[name]}\n{value.strip()}" if name in fields else value.strip()
            )
    return fields


def _lowercase_header_names(headers: dict[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers.items()}


def _digest_matches(lower_headers: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, value = (
        lower_headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or lower_headers.get("warc-type") == "revisit":
        return None
    return value in (base64.b32encode(digest).decode(), digest.hex().upper())

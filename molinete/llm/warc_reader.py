"""Read WARC archives into one row per record, parsing each archive in a single task."""

import base64
import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from molinete.llm.batches import map_rows
from molinete.llm.warc_writer import RECORD_END

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_line string, fields map<string, string>,
    payload binary, payload_bytes long, payload_digest string, intact boolean
"""
_READ_BYTES = 1 << 20


def read_warc(spark: SparkSession, path: str, keep_payloads: bool = True) -> DataFrame:
    """Read records from the `*.gz` and `*.warc` archives at `path`.

    `fields` holds the HTTP headers, or a metadata record's fields, keyed by lowercase name. The
    payload is the content after them. Its size and base32 SHA-1 are computed, except that revisit
    records report their declared digest. `intact` is false on truncation or a digest mismatch.
    Bytes outside any record are skipped. Archives are streamed, whether uncompressed, gzipped per
    file or gzipped per record. Uncompressed archives require a shuffle.
    """
    gzipped = _read_chunks(spark, path, "*.gz", RECORD_END)
    # Spark splits uncompressed files across tasks, which is only exact if the separator cannot
    # overlap itself. Record boundaries depend on earlier records, so the splits are reassembled.
    split_chunks = _read_chunks(spark, path, "*.warc", "\r")
    uncompressed = split_chunks.repartition("archive").sortWithinPartitions(
        "archive", "split", "number"
    )
    chunks = gzipped.select("archive", "bytes").union(
        uncompressed.select("archive", "bytes")
    )
    return map_rows(
        chunks, partial(_parse_archives, keep_payloads=keep_payloads), RECORD_SCHEMA
    )


def _read_chunks(
    spark: SparkSession, path: str, pattern: str, separator: str
) -> DataFrame:
    """Read each `archive` as delimited chunks of `bytes`, sequenced by `split` and `number`.

    The separator is prepended, since appending it could make a truncated record look complete.
    """
    return spark.read.text(path, lineSep=separator, pathGlobFilter=pattern).select(
        xxhash64("_metadata.file_path").alias("archive"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        concat(lit(separator.encode()), col("value").cast("binary")).alias("bytes"),
    )


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _parse_archives(pieces: Iterator[dict], keep_payloads: bool) -> Iterator[dict]:
    for _, archive_chunks in groupby(pieces, itemgetter("archive")):
        stream = io.BufferedReader(
            _ChunkStream(map(itemgetter("bytes"), archive_chunks))
        )
        for line in stream:
            if line.startswith((b"WARC/", b"\rWARC/")):
                headers = _parse_fields(b"".join(takewhile(bytes.strip, stream)))
                yield _parse_record(headers, stream, keep_payloads)


def _parse_record(
    header_list: list[tuple[str, str]], stream: io.BufferedReader, keep_payload: bool
) -> dict:
    headers = dict(header_list)
    block, is_complete = _read_block(stream, headers.get("content-length", ""))
    http_line, fields, payload = _split_block(block, headers.get("content-type", ""))
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_base32_sha1 = algorithm == "SHA1" and len(declared_digest) == 32
    if headers.get("warc-type") == "revisit":
        digest = declared_digest if is_base32_sha1 else None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_list if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_line": http_line,
        "fields": fields,
        "payload": payload if keep_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "intact": is_complete and (not is_base32_sha1 or digest == declared_digest),
    }


def _read_block(stream: io.BufferedReader, declared_length: str) -> tuple[bytes, bool]:
    """Return a record's content block and whether it is complete.

    The block is read in chunks because the declared length may be corrupt.
    """
    if not declared_length.isdecimal():
        return b"", False
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks), not remaining


def _split_block(
    block: bytes, content_type: str
) -> tuple[str | None, dict[str, str], bytes]:
    """Split a block into its HTTP start line, fields and payload, comma-joining repeated fields."""
    http_line = None
    header_bytes = b""
    payload = block
    if content_type.startswith("application/warc-fields"):
        header_bytes, payload = block, b""
    elif content_type.startswith("application/http"):
        header_bytes, _, payload = block.partition(b"\r\n\r\n")
        start_line, _, header_bytes = header_bytes.partition(b"\r\n")
        http_line = start_line.decode(errors="replace")
    fields = {}
    for name, value in _parse_fields(header_bytes):
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return http_line, fields, payload


def _parse_fields(header_bytes: bytes) -> list[tuple[str, str]]:
    """Parse headers into (name, value) pairs, unfolding indented continuation lines."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\n")]
    return [
        (name.lower(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]

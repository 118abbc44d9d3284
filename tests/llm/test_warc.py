"""Tests for WARC round trips and capture assembly from external archives. Pages are synthetic."""

import base64
import gzip
import hashlib
import random
import re

import pytest

from molinete.llm.captures import (
    assemble_captures,
    find_orphan_records,
    resolve_revisits,
)
from molinete.llm.warc_reader import read_warc
from molinete.llm.warc_writer import write_warc
from tests.helpers import session_settings
from tests.llm.corpora import table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, name, block=b"", concurrent_to=(), extra=()):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{name}>",
        *extra,
    ]
    lines += [f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to]
    header = "\r\n".join([*lines, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def parse_record_types_strict(archive):
    """Return an archive's record types, strictly validating version, framing and record IDs."""
    record_types = []
    while archive:
        header_bytes, _, archive = archive.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and archive[length : length + 4] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
        )
        record_types.append(headers["WARC-Type"])
        archive = archive[length + 4 :]
    return record_types


def page_id(capture):
    page_id = capture.metadata[0].fields.get("page-id")
    return page_id and int(page_id)


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    forged_html = (
        "\r\r\n\r\n"
        + make_warc_record("response", "forged", b"text").decode()
        + "\r\n\r"
    )
    rows = [
        (5, "http://example.com/a b\r\nWARC-Type: x", "same é😀"),
        (3, "http://example.com/first#top", "same é😀"),
        (None, "not a url", "same é😀"),
        (1, None, None),
        (2, "http://example.com", ""),
        (6, "http://example.com/forged", forged_html),
        (6, "http://example.com/forged", forged_html),
        (7, "http://example.com/long", "\0<p>long</p>\n" * 300_000),
    ]
    path = str(tmp_path / "archives")
    write_warc(
        with_clashing_columns(table(spark, rows, PAGES_SCHEMA)), path, pages_per_file=2
    )
    archives = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/*.gz")
    ]
    assert (
        sum(parse_record_types_strict(archive).count("revisit") for archive in archives)
        == 3
    )

    captures = resolve_revisits(assemble_captures(read_warc(spark, path))).collect()
    payloads_by_id = {row[0]: (row[2] or "").encode() for row in rows}
    assert len(captures) == len(payloads_by_id)
    for capture in captures:
        payload = payloads_by_id[page_id(capture)]
        response = (capture.original or capture).response
        assert (response.payload, response.payload_bytes) == (payload, len(payload))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.payload_digest == digest and capture.response.intact
        assert [request.http_line[:5] for request in capture.requests] == ["GET /"]
    revisits = {page_id(c): page_id(c.original) for c in captures if c.original}
    assert revisits == {5: 3, None: 3, 2: 1}


@pytest.mark.parametrize("rows", [[], [(1, "a:b", "tiny"), (2, "a:c", "tiny")]])
def test_writes_no_revisits_for_small_payloads_or_empty_input(spark, tmp_path, rows):
    path = str(tmp_path / "archives")
    write_warc(table(spark, rows, PAGES_SCHEMA), path, min_revisit_bytes=5)
    captures = assemble_captures(read_warc(spark, path)).collect()
    assert [capture.response.record_type for capture in captures] == ["response"] * len(
        rows
    )


def test_assembles_captures_across_files_with_links_in_either_direction(
    spark, tmp_path
):
    extra_headers = ["Content-Type: application/http;\r\n msgtype=response"]
    http_response = b"HTTP/1.1 200 OK\r\nVary: a\r\nvary: b\r\n\r\n\xff\xfe\r\n\r\n"
    gzip_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "one", http_response, ["ask-one"], extra_headers),
        make_warc_record("request", "ask-two", concurrent_to=["two"]),
        *(
            make_warc_record("metadata", f"note-{n}", concurrent_to=["two"])
            for n in range(4)
        ),
    ]
    uncompressed_records = [
        make_warc_record("request", "ask-one"),
        b"stray bytes\r\n",
        make_warc_record("metadata", "via-request", concurrent_to=["ask-one"]),
        make_warc_record("resource", "two", b"text", ["ask-two"]),
        make_warc_record("resource", "two", b"text", ["ask-two"]),
        make_warc_record("request", "unanswered", concurrent_to=["lost"]),
        make_warc_record("revisit", "three", extra=["WARC-Refers-To: <lost>"]),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(b"".join(uncompressed_records))
    records_df = read_warc(spark, str(tmp_path))
    chunks = resolve_revisits(assemble_captures(records_df, 2)).collect()
    captures_by_id = {c.capture_id: c for c in chunks if c.response}
    actual = [
        (c.capture_id, c.piece, [r.record_id for r in c.requests + c.metadata])
        for c in chunks
    ]
    assert sorted(actual) == [
        ("<one>", 0, ["<ask-one>", "<via-request>"]),
        ("<three>", 0, []),
        ("<two>", 0, ["<ask-two>", "<note-0>", "<note-1>"]),
        ("<two>", 1, ["<note-2>", "<note-3>"]),
    ]
    response = captures_by_id["<one>"].response
    assert (response.payload, response.fields) == (
        b"\xff\xfe\r\n\r\n",
        {"vary": "a, b"},
    )
    assert captures_by_id["<three>"].original is None
    orphan_ids = {row.record_id for row in find_orphan_records(records_df).collect()}
    assert orphan_ids == {"<info>", "<unanswered>"}


def test_large_capture_is_chunked_without_loss_or_duplicates(spark, tmp_path):
    record_to_capture = {
        f"{capture_id}-{n:03}": capture_id
        for capture_id in ("one", "two")
        for n in range(140)
    }
    linked_records = [
        make_warc_record(
            ("request", "metadata")[n % 2], record_id, concurrent_to=[capture_id]
        )
        for n, (record_id, capture_id) in enumerate(record_to_capture.items())
    ]
    other_records = [
        make_warc_record("resource", "one"),
        make_warc_record("resource", "two"),
        make_warc_record("request", "untied"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(linked_records * 2 + other_records))
    )
    records_df = read_warc(spark, str(tmp_path))
    captures = assemble_captures(records_df).collect()
    nested = [
        (r.record_id, c.capture_id) for c in captures for r in c.requests + c.metadata
    ]
    orphans = [
        (row.record_id, None) for row in find_orphan_records(records_df).collect()
    ]
    assert len(nested) == 4 * 70
    assert sorted(len(c.requests + c.metadata) for c in captures) == [12, 12, 128, 128]
    expected = [
        (f"<{record_id}>", f"<{capture_id}>")
        for record_id, capture_id in record_to_capture.items()
    ]
    assert sorted(nested + orphans) == [*expected, ("<untied>", None)]


def test_bucketed_row_numbering_preserves_all_capture_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("molinete.llm.captures.LANE_RECORDS", 20)
    metadata_records = [
        make_warc_record("metadata", f"{n:03}", concurrent_to=["one"])
        for n in range(100)
    ]
    revisit = make_warc_record("revisit", "two", extra=["WARC-Refers-To: <one>"])
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("resource", "one"), revisit, *metadata_records])
    )
    rows = resolve_revisits(
        assemble_captures(read_warc(spark, str(tmp_path)), 8)
    ).collect()
    metadata_ids = sorted(record.record_id for row in rows for record in row.metadata)
    assert metadata_ids == [f"<{n:03}>" for n in range(100)]
    assert max(len(row.metadata) for row in rows) == 8
    chunks_with_response = sorted(
        (row.capture_id, row.piece) for row in rows if row.response
    )
    assert chunks_with_response == [("<one>", 0), ("<two>", 0)]


def test_uncompressed_archive_is_read_in_splits_without_loading_whole_file(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n\r\n",
        b"\xff\0",
        b"\xef\xbb\xbf",
        make_warc_record("resource", "forged"),
    ]
    blocks = [b"".join(rng.choices(fragments, k=n % 20)) for n in range(200)]
    records = [make_warc_record("resource", n, block) for n, block in enumerate(blocks)]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:120]))
    (tmp_path / "b.warc").write_bytes(b"".join(records[120:]))
    settings = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.sources.binaryFile.maxLength": "997",
    }
    with session_settings(spark, settings):
        rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted((row.record_id, row.payload, row.intact) for row in rows) == sorted(
        (f"<{n}>", block, True) for n, block in enumerate(blocks)
    )


def test_record_truncated_by_one_byte_is_not_intact(spark, tmp_path):
    # Deliberately corrupted: both archives are missing the last byte of the content block.
    truncated = make_warc_record("resource", "cut", b"text")[:-5]
    (tmp_path / "a.warc").write_bytes(truncated)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(truncated))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(row.payload, row.intact) for row in rows] == [(b"tex", False)] * 2


def test_corrupt_records_are_flagged(spark, tmp_path):
    # Deliberately corrupted: a digest mismatch, a non-numeric length and a truncated record.
    records = [
        make_warc_record(
            "resource",
            "wrong",
            b"text",
            extra=[f"WARC-Payload-Digest: sha1:{'A' * 32}"],
        ),
        make_warc_record("resource", "unmeasured", b"text").replace(
            b"length: 4", b"length: four"
        ),
        make_warc_record("resource", "fine", b"text"),
        make_warc_record("resource", "cut", b"x" * 100)[:-50],
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(records))
    intact = {
        row.record_id: row.intact for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert intact == {
        "<wrong>": False,
        "<unmeasured>": False,
        "<fine>": True,
        "<cut>": False,
    }

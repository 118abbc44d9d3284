"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from molinete.llm.storage import materialize_for_join
from molinete.llm.text import text_or_empty

RECORD_END = "\r\n\r\n"
PAGE_ID_FIELD = "page-id"
PAGES_PER_FILE = 100_000

# The base 32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = PAGES_PER_FILE,
) -> None:
    """Write rows of `page_id`, `url` and `html` to gzipped archives in a new directory at `path`.

    Each page produces a response record plus concurrent request and metadata records. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls
    last) is the response, and the rest are revisit records that refer to it. Null HTML is treated
    as empty and a null URL as `about:blank`. Record IDs are derived from the row, so duplicate rows
    produce identical captures.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    enriched = _with_record_metadata(pages)
    eligible = enriched.filter(octet_length("html") >= min_revisit_bytes)
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "name", "uri")).alias(
        "original"
    )
    payloads = eligible.groupBy("sha1").agg(first_page, count("*").alias("n_pages"))
    originals = payloads.filter("n_pages > 1").select(
        "sha1", "original.name", "original.uri"
    )
    originals = materialize_for_join(
        originals.toDF("sha1", "original_name", "original_uri")
    )
    records = [
        _build_response_record(date),
        _build_request_record(date),
        _build_metadata_record(date),
    ]
    captures = enriched.join(originals, "sha1", "left").select(
        concat_ws(RECORD_END, *records)
    )
    # Records end in two CRLFs, so a text file with that line separator is a valid archive. Spark's
    # writer supports any file system and commits each file exactly once, even after executor loss.
    options = {"maxRecordsPerFile": pages_per_file, "zlib.compress.level": "BEST_SPEED"}
    captures.write.options(**options).text(path, compression="gzip", lineSep=RECORD_END)


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    """Return pages with a header-safe `uri`, the payload's `sha1` and a unique `name`."""
    uri = coalesce("url", lit("about:blank"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    html = text_or_empty("html")
    normalized = pages.select(
        "page_id", uri.alias("uri"), html.alias("html"), F.sha1(html).alias("sha1")
    )
    return normalized.withColumn("name", concat_ws(" ", "sha1", "uri", "page_id"))


def _build_response_record(date: str) -> Column:
    is_revisit = col("name") != col("original_name")
    http_headers = _format_header_block(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("html"),
        },
    )
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id("capture", "original_name"),
        "WARC-Refers-To-Target-URI": col("original_uri"),
        "WARC-Refers-To-Date": date,
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _make_record_id("capture"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        "Content-Type": "application/http; msgtype=response",
    }
    return _format_record(
        headers, date, concat(http_headers, when(is_revisit, "").otherwise(col("html")))
    )


def _build_request_record(date: str) -> Column:
    host, target = (
        regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    block = _format_header_block(
        concat(lit("GET /"), target, lit(" HTTP/1.1")), {"Host": host}
    )
    return _build_auxiliary_record(
        "request", "application/http; msgtype=request", date, block
    )


def _build_metadata_record(date: str) -> Column:
    block = _format_fields({PAGE_ID_FIELD: col("page_id")})
    return _build_auxiliary_record("metadata", "application/warc-fields", date, block)


def _build_auxiliary_record(
    record_type: str, content_type: str, date: str, block: Column
) -> Column:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(record_type),
        "WARC-Concurrent-To": _make_record_id("capture"),
        "Content-Type": content_type,
    }
    return _format_record(headers, date, block)


def _format_record(headers: dict, date: str, block: Column) -> Column:
    """Format a WARC record without its two trailing CRLFs."""
    common_headers = {"WARC-Date": date, "WARC-Target-URI": col("uri")}
    length_header = {"Content-Length": octet_length(block)}
    return concat(
        _format_header_block(lit("WARC/1.1"), headers | common_headers | length_header),
        block,
    )


def _format_header_block(start_line: Column, fields: dict) -> Column:
    return concat(start_line, lit("\r\n"), _format_fields(fields), lit("\r\n"))


def _format_fields(fields: dict) -> Column:
    """Format each non-null field as a header line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def _make_record_id(record_type: str, name: str = "name") -> Column:
    """Build a deterministic, name-based UUID that is stable across task retries."""
    hex_digest = md5(concat(lit(record_type), col(name)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to base32, 40 bits at a time."""
    parts = [
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)
    ]
    return translate(concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)

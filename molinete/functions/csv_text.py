"""Parse CSV text stored in a column, for files whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    split,
    transform,
    when,
)

# Field values that represent null in delivered files.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN"]

# Possessive quantifiers keep the regex engine from recursing over long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and the byte-order mark."""
    return array_remove(split(text, r"\A\x{FEFF}|\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def token_to_null(field: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return when(~field.isin(NULL_TOKENS), field)


def text_digest() -> Column:
    """Return the SHA-256 digest of `csv_text`, or null if the text is null."""
    return sha2("csv_text", 256)

"""Shared column expressions for document text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

DIGEST_BYTES = 16


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def split_words(text: Column, pattern: str = r"\S+") -> Column:
    """Extract the words matching `pattern`. By default, this splits on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_nonblank_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Collision risk is negligible for trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def document_key() -> Column:
    """Build a document key that handles null or duplicate IDs and sorts by ID, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often lambdas in `func` use it."""
    return transform(array(value), lambda x: func(x))[0]

"""Validate stored HTTP responses, which are rows with `http_status` and `body`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, lit, when

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the entire text is well-formed JSON. Return false for null.

    Spark's parsers stop after the first value and return partial results for malformed input, so
    the text is wrapped in an object with a trailing sentinel field that parses only if everything
    before it is valid. It is tested as a field and in an array, as only a single value passes both.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"text":{prefix}'), text, lit(f'{suffix},"reached":true}}')
        )
        return from_json(wrapped, "reached boolean", _STRICT_JSON_OPTIONS)[
            "reached"
        ].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def is_valid_response() -> Column:
    """Check whether a response has status 200 and a well-formed JSON body. Never null."""
    return col("http_status").eqNullSafe(HTTP_OK) & is_json(col("body"))


def is_valid_array_response() -> Column:
    """Check whether a response is valid and its body is a JSON array. Never null."""
    return is_valid_response() & col("body").rlike(r"\A\s*\[")


def failure_reason() -> Column:
    """Return the reason a response is invalid, or null if it is valid."""
    status = col("http_status")
    return (
        when(status.isNull(), "no response")
        .when(status != HTTP_OK, concat(lit("HTTP "), status.cast("string")))
        .when(~is_json(col("body")), "malformed JSON")
    )

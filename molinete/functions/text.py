"""Normalization rules for matching place names with different spellings.

Every rule maps a column to a column, preserves nulls and runs on the JVM. Results for `RÍO`:

    unaccent  RIO      fold  rio      lower_strip  río      spanish_key  rio      sql_key  río

Spark has no Unicode decomposition function, so `unaccent` and the rules built on it call the ICU
library bundled with Spark. Spark treats that call as non-deterministic: add its result as a
column before joining on it, and filter before it rather than after.
"""

import sys
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    btrim,
    call_function,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    when,
)

NameRule = Callable[[Column], Column]

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITE_SPACE = "".join(
    char for char in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)) if char.isspace()
)
_SPACES = "".join(char for char in _WHITE_SPACE if unicodedata.category(char) == "Zs")

# Spanish accented letters and their ASCII equivalents. The SQL rule also maps uppercase Ñ.
_SPANISH_TRANSLITERATION = ("áéíóúüñ", "aeiouun")
_SQL_TRANSLITERATION = ("áéíóúüñÑ", "aeiouunn")


@cache
def _combining_mark_pattern() -> str:
    """Build a regex for characters with a non-zero combining class, as `\\p{M}` is too broad."""
    marks = [
        code for code in range(sys.maxunicode + 1) if unicodedata.combining(chr(code))
    ]
    ranges = []
    for _, group in groupby(enumerate(marks), lambda item: item[1] - item[0]):
        code_points = [code for _, code in group]
        ranges.append(f"{chr(code_points[0])}-{chr(code_points[-1])}")
    # A single-range check rejects Latin letters before the large character class is evaluated.
    return f"[^\\x00-\\u{marks[0] - 1:04x}](?<=[{ranges[0]}]|[{''.join(ranges[1:])}])"


def as_written(name: Column) -> Column:
    """Return the name unchanged."""
    return name


def strip(name: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return btrim(name, lit(_WHITE_SPACE))


def unaccent(name: Column) -> Column:
    """Apply NFKD decomposition and drop combining marks, preserving case and spaces."""
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(True)
    )
    has_non_ascii = octet_length(name) > length(name)
    unaccented = regexp_replace(decomposed, _combining_mark_pattern(), "")
    return when(has_non_ascii, unaccented).otherwise(name)


def fold(name: Column) -> Column:
    """Strip, unaccent and lowercase. This is the default rule."""
    return lower(unaccent(strip(name)))


def fold_then_strip(name: Column) -> Column:
    """Like `fold`, but strip last to also trim any spaces introduced by decomposition."""
    return strip(lower(unaccent(name)))


def lower_strip(name: Column) -> Column:
    """Lowercase and strip, preserving accents."""
    return strip(lower(name))


def spanish_key(name: Column) -> Column:
    """Strip, lowercase and transliterate Spanish accented letters, preserving other accents."""
    return translate(lower_strip(name), *_SPANISH_TRANSLITERATION)


def sql_key(name: Column) -> Column:
    """Transliterate Spanish letters, trim spaces, then lowercase. Uppercase vowels keep accents."""
    return lower(btrim(translate(name, *_SQL_TRANSLITERATION), lit(_SPACES)))


def register_sql_key(
    spark: SparkSession, function_name: str = "normalize_text"
) -> NameRule:
    """Register `sql_key` as a temporary SQL function and return a rule that calls it."""
    accented, unaccented = _SQL_TRANSLITERATION
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(name STRING) RETURNS STRING "
        f"RETURN lower(btrim(translate(name, '{accented}', '{unaccented}'), '{_SPACES}'))"
    )
    return lambda name: call_function(function_name, name)


def make_python_rule(normalize: Callable[[str], str | None]) -> NameRule:
    """Wrap `normalize` in a pandas UDF that calls it once per distinct non-null name per batch."""

    @pandas_udf("string")
    def apply(names: pd.Series) -> pd.Series:
        normalized = {name: normalize(name) for name in names.dropna().unique()}
        return names.map(normalized).astype(object)

    return apply

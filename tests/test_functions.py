"""Tests for name normalization, date parsing, JSON validation and CSV splitting."""

import csv
import io
import re
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from molinete.functions import text
from molinete.functions.csv_text import split_fields, split_lines
from molinete.functions.dates import (
    parse_date,
    parse_date_or_fail,
    parse_exact_date,
    matches_date,
)
from molinete.functions.numbers import parse_integer
from molinete.functions.phonetics import spanish_sound
from molinete.functions.responses import is_json
from tests.helpers import evaluate


def without_marks(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    return decomposed.translate(
        {ord(c): None for c in decomposed if unicodedata.combining(c)}
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (text.unaccent, ["RIO", "\tCANUELAS ", "Sao Tome", "AB ø", None]),
        (text.fold, ["rio", "canuelas", "sao tome", "ab ø", None]),
        (text.lower_strip, ["río", "cañuelas", "são tomé", "ａｂ ø", None]),
        (text.spanish_key, ["rio", "canuelas", "são tome", "ａｂ ø", None]),
        (text.sql_key, ["río", "\tcanuelas", "são tome", "ａｂ ø", None]),
    ],
)
def test_normalization_rules_match_documented_behavior(spark, rule, expected):
    names = ["RÍO", "\tCAÑUELAS\N{NO-BREAK SPACE}", "São Tomé", "ＡＢ ø", None]
    assert evaluate(spark, rule, names) == expected


def test_unaccent_matches_python_for_all_assigned_unicode(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    names = re.findall(".{1,50}", assigned, re.DOTALL)
    assert evaluate(spark, text.unaccent, names) == list(map(without_marks, names))


def test_fold_then_strip_removes_space_from_decomposed_accent(spark):
    name = "\N{ACUTE ACCENT}Ana"
    assert evaluate(spark, text.fold, [name]) == [" ana"]
    assert evaluate(spark, text.fold_then_strip, [name]) == ["ana"]


def test_registered_sql_key_is_callable_from_sql(spark):
    text.register_sql_key(spark)
    row = spark.sql(
        "SELECT normalize_text(' RÍO Ñandú '), normalize_text(NULL)"
    ).first()
    assert tuple(row) == ("río nandu", None)


def test_make_python_rule_wraps_python_function(spark):
    rule = text.make_python_rule(lambda name: name.title() if name else None)
    assert evaluate(spark, rule, ["río alto", None, "", "río alto"]) == [
        "Río Alto",
        None,
        None,
        "Río Alto",
    ]


def test_date_parsers_accept_only_valid_year_first_dates(spark):
    date_only = ["2024-01-05", "2024-1-5"]
    with_time = ["2024-01-05 23:59:59", "2024-1-5T23:30:00-11:00"]
    invalid = [
        "05/01/2024",
        "2024-02-30",
        "0000-01-01",
        "2024",
        "2024-01",
        " 2024-01-05",
    ]
    invalid += ["2024-01-05\n", "2024-01-05 x", "2024-01-051", "+2024-01-05", "", None]
    invalid += [
        "2024-01-05 9 de julio",
        "2024-01-05 2024-01-20",
        "2024-01-05 25:00",
        "2024-1-5 8:00x",
    ]
    expected_date = date(2024, 1, 5)
    values = date_only + with_time + invalid
    assert evaluate(spark, parse_date, values) == [expected_date] * 4 + [None] * len(
        invalid
    )
    assert evaluate(spark, parse_exact_date, values) == [expected_date] * 2 + [None] * (
        2 + len(invalid)
    )


def test_matches_date_accepts_format_variants_and_rejects_prefix_matches(spark):
    matching = ["2024-01-02", "2024-1-02", "2024-01-2", "2024-1-2 08:00"]
    non_matching = ["2024-01-20", "2024-1-29", "2024-01-02x", "2024-11-02"]
    actual = evaluate(
        spark,
        lambda value: matches_date(value, date(2024, 1, 2)),
        matching + non_matching,
    )
    assert actual == [True] * 4 + [False] * 4


def test_parse_date_or_fail_allows_null_and_reports_invalid_value(spark):
    assert evaluate(spark, parse_date_or_fail, ["2024-1-5", None]) == [
        date(2024, 1, 5),
        None,
    ]
    with pytest.raises(PySparkException, match="not a date: 2024-02-30"):
        evaluate(spark, parse_date_or_fail, ["2024-02-30"])


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    values = [
        "007",
        "-9223372036854775808",
        "9223372036854775808",
        "+1",
        " 1",
        "1.0",
        "1\n",
        None,
    ]
    assert evaluate(spark, parse_integer, values) == [7, -(2**63)] + [None] * 6


def test_is_json_validates_entire_string(spark):
    # The malformed response bodies are synthetic.
    valid = [
        '{"a": [1, null]}',
        " [ ]\n",
        '{"a": 1, "a": 2}',
        '{"reached": null}',
        "null",
    ]
    malformed = [
        '{"a": [1, 2',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
    ]
    malformed += ['{"a": {"b": 1}', "<html>", "", None]
    malformed += [
        '{"a":1},"b":2',
        '[1],"x":[2]',
        "1,2",
        '1,"reached":true}',
        '1],"reached":true}',
    ]
    assert evaluate(spark, is_json, valid + malformed) == [True] * len(valid) + [
        False
    ] * len(malformed)


def test_split_lines_splits_on_lf_or_crlf_and_skips_empty_lines(spark):
    content = "\N{BYTE ORDER MARK}a\r\n\r\nb\rc\n\n \nd"
    assert evaluate(spark, split_lines, [content, "", None]) == [
        ["a", "b\rc", " ", "d"],
        [],
        None,
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text('a", \\ñ'), min_size=1), min_size=20))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_malformed_quoting_returns_null_and_long_fields_do_not_overflow(spark):
    lines = ['"open,1', '"closed"early,1', 'in"side,1', '"' + 'ab""' * 50_000 + '",1']
    assert evaluate(spark, split_fields, lines) == [
        None,
        None,
        None,
        ['ab"' * 50_000, "1"],
    ]


def test_homophones_share_phonetic_key():
    homophones = {
        "Villa Gómez": "BIYA GOMES",
        "Huerquí": "uerki",
        "General Cerro": "Jeneral-Sero",
    }
    assert all(
        spanish_sound(name) == spanish_sound(variant)
        for name, variant in homophones.items()
    )
    assert (
        len(
            set(
                map(spanish_sound, ["Chaco", "Caco", "Guerra", "Gera", "Km 11", "Km 1"])
            )
        )
        == 6
    )

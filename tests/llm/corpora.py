"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators also use internally.
CLASHING_COLUMNS = [
    *"doc row key node words runs cut index count label block slot size ids line".split(),
    *"counts features position item token name sha1 uri content leader".split(),
    "dotted.name",
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns operators must ignore and preserve."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, using the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the `CLASHING_COLUMNS` values are unchanged in every row."""
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def make_random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental repeated phrases."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge cases: nulls, empty and long texts, unusual characters, duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text = make_random_text(rng, 30)
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "\0 \x1c\x85\xa0  É İ 𝒳😀 é\r\n",
    ]
    texts += ["x" * 100_000, make_random_text(rng, 30_000)]
    return [
        *enumerate(texts, first_id),
        (None, make_random_text(rng, 25)),
        (None, None),
        (first_id - 1, duplicate_text),
        (first_id - 1, duplicate_text),
        (first_id - 1, make_random_text(rng, 30)),
    ]

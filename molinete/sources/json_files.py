"""JSON I/O: JSON Lines for tables, and one pretty-printed array per file for holidays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline
from pyspark.sql.types import ArrayType, StructType


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with UTF-8 JSON Lines, leaving accented characters unescaped."""
    df.write.mode("overwrite").json(folder, encoding="UTF-8", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, matching fields by name. Missing fields are null; extra ones are dropped."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain a multiline JSON array, returning one row per element."""
    # Spark's multiline JSON reader would reject an entire file because of one null element.
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return raw_df.select(inline(from_json("value", ArrayType(schema))))

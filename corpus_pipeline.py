"""Filter, deduplicate, decontaminate and tokenize raw documents for training.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the labels and
the benchmark. All stages but the last preserve their input columns. Null and empty texts pass
every filter and produce no tokens; rows with null ids get no special handling; `remove_near_copies`
reduces duplicate rows to one; and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from molinete.llm.decontamination import drop_contaminated
from molinete.llm.line_dedup import deduplicate_lines_and_drop_emptied
from molinete.llm.near_dedup import drop_near_duplicates
from molinete.llm.queries import tokenize_with_digests, load_training_labels
from molinete.llm.toxicity import drop_toxic, fit_toxicity_model
from molinete.session import build_session
from molinete.sources import files
from molinete.sources.scratch import create_scratch_folder
from molinete.sources.tables import read_table_inferred


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose nearest labelled examples are toxic."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences, drop documents this empties, and update `n_chars`."""
    deduplicated = deduplicate_lines_and_drop_emptied(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (at least 80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain benchmark text."""
    return drop_contaminated(docs, read_table_inferred(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute digests of its token ids and decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_runs),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on the `documents` table, checkpointing each result as Parquet.

    A stage writes to `<output_dir>/<name>/attempt=<n>`. Rerunning with the same `output_dir`
    skips completed stages and retries the interrupted one as a new attempt.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table_inferred(spark, sf_dir, "documents")
    for name, stage in STAGES:
        last_attempt = max(
            files.list_numeric_suffixes(spark, f"{output_dir}/{name}", "attempt="),
            default=0,
        )
        attempt_dir = f"{output_dir}/{name}/attempt={last_attempt}"
        if not files.is_write_complete(spark, attempt_dir):
            attempt_dir = f"{output_dir}/{name}/attempt={last_attempt + 1}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir, compression="zstd")
        docs = spark.read.parquet(attempt_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    options = parser.parse_args(argv)
    tokens = run_pipeline(
        build_session("corpus pipeline"), options.input, options.output
    )
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()

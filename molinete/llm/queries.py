"""Ready-to-run jobs that apply the corpus operators to the tables in a data directory."""

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from importlib import resources
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from molinete.llm import bpe, chat, toxicity
from molinete.llm.batches import map_rows
from molinete.llm.captures import assemble_captures, resolve_revisits
from molinete.llm.decontamination import find_contamination
from molinete.llm.labels import is_held_out
from molinete.llm.line_dedup import deduplicate_lines
from molinete.llm.near_dedup import find_near_duplicates
from molinete.llm.quality_classifier import fit_quality_model, score_quality
from molinete.llm.quality_rules import BASE_RULES, check_quality
from molinete.llm.sharding import assign_shards
from molinete.llm.storage import materialize_for_join
from molinete.llm.tiles import SimilarityConfig
from molinete.llm.warc_reader import read_warc
from molinete.llm.warc_writer import PAGE_ID_FIELD, write_warc
from molinete.operators.joins import uncompressed_bytes, join_null_safe
from molinete.partitioning import repartition_for_parallelism
from molinete.sources.scratch import create_scratch_folder
from molinete.sources.tables import read_table_inferred

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_GATHERED_BYTES = 16 * 1024 * 1024


def compute_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the quality rules."""
    stat_names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    checked = check_quality(_read_documents(spark, data_dir), measured=stat_names)
    base_failed = reduce(or_, (rule.column(stat_names) for rule in BASE_RULES))
    return checked.select(
        "doc_id", *stat_names, base_failed.alias("base_failed"), "kept"
    )


def find_near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )


def round_trip_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read back and summarize each page."""
    path = output_dir or f"{create_scratch_folder(spark)}/archives"
    write_warc(read_table_inferred(spark, data_dir, "pages"), path)
    captures = resolve_revisits(
        assemble_captures(read_warc(spark, path, keep_payloads=False))
    )
    page_id, original_id = (
        get(metadata, 0)["fields"][PAGE_ID_FIELD].cast("long")
        for metadata in ("metadata", "original.metadata")
    )
    return captures.filter(isnotnull("response")).select(
        page_id.alias("page_id"),
        *(
            coalesce(f"original.response.{name}", f"response.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "response.record_type",
        original_id.alias("refers_to"),
    )


def compute_chat_digests(
    conversations: DataFrame, max_gathered_bytes: int = MAX_GATHERED_BYTES
) -> DataFrame:
    """Format plain-text conversations, then hash the parsed turns and the text in the loss mask.

    Partial SHA-256 digests cannot be merged, so the few conversations that span several rows are
    reassembled after each row is parsed. Those over `max_gathered_bytes` are hashed incrementally
    instead, which is the only case that runs Python on the executors.
    """
    n_bytes = uncompressed_bytes(conversations.select("role", "text")).alias("n_bytes")
    segments = conversations.groupBy("conv_id", chat.segment_index(col("turn")))
    segments = segments.agg(count("*").alias("count"), n_bytes)
    n_pieces = F.sum(ceil(col("count") / chat.SEGMENT_TURNS)).alias("n_pieces")
    is_oversized = (F.sum("n_bytes") > max_gathered_bytes).alias("is_huge")
    sizes = segments.groupBy("conv_id").agg(n_pieces, is_oversized)
    multi_row = materialize_for_join(
        sizes.filter("n_pieces > 1").select("conv_id", "is_huge")
    )

    def round_trip(ids: DataFrame, how: str = "semi") -> DataFrame:
        return _round_trip_chats(
            join_null_safe(conversations, ids.select("conv_id"), ["conv_id"], how)
        )

    digests = _digest_in_memory(
        round_trip(multi_row, "anti"), round_trip(multi_row.filter("not is_huge"))
    )
    oversized = multi_row.filter("is_huge")
    if oversized.isEmpty():
        return digests
    sort_keys = ["conv_id", asc_nulls_last("segment"), "piece"]
    ordered = repartition_for_parallelism(
        round_trip(oversized), "conv_id"
    ).sortWithinPartitions(*sort_keys)
    return digests.unionByName(
        map_rows(ordered, _digest_incrementally, digests.schema.simpleString())
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    deduped = deduplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_lines.n_lines", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return deduped.withColumn("n_removed_lines", n_removed)


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_with_digests(_read_documents(spark, data_dir), tokenizer_path).drop(
        "packed_ids"
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents, returning the `compute_token_digests` columns plus `packed_ids`.

    The tokenizer defaults to `TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = bpe.load_tokenizer(path)
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a quality model and score each document. A third of the labels is held out."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), threshold)


def assign_document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    Changing the shard count requires a new plan, so `grown_shard` is always null.
    """
    return assign_shards(_read_documents(spark, data_dir), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table_inferred(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score documents for toxicity, with supporting examples. A third of the labels is held out."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), threshold, "evidence"
    )


def load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load column `name` of the `labels` table as `label`, excluding held-out documents."""
    labels = read_table_inferred(spark, data_dir, "labels")
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col(name).alias("label")
    )


def get_duckdb_sql(name: str) -> str:
    """Return a DuckDB query over the input tables: `benchmark_overlap` or `text_counts`."""
    return (resources.files("molinete.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_inferred(spark, data_dir, "documents")


def _round_trip_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and parse each segment back into `turns` and `loss`.

    `turns` holds a role line and the text for each turn; `loss` is the text in the loss mask.
    """
    segments = chat.format_chats(
        conversations.withColumn("parts", chat.text_to_parts(col("text")))
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return segments.withColumn("turns", chat.parse_turns(col("text"))).select(
        "conv_id",
        "segment",
        "piece",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", lines).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )


def _digest_in_memory(single_row: DataFrame, multi_row: DataFrame) -> DataFrame:
    """Hash single-row conversations directly, and multi-row ones after concatenating their rows."""
    part = struct(isnull("segment").alias("last"), "segment", "piece", "turns", "loss")
    aggregated = multi_row.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        sort_array(collect_list(part)).alias("parts"),
    )
    concatenated = aggregated.withColumns(
        {c: concat_ws("", f"parts.{c}") for c in ("turns", "loss")}
    )
    return single_row.unionByName(
        concatenated.drop("parts"), allowMissingColumns=True
    ).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_incrementally(pieces: Iterator[dict]) -> Iterator[dict]:
    """Hash each conversation one piece at a time. `pieces` must already be sorted."""
    for conv_id, conversation in groupby(pieces, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for piece in conversation:
            turns_hash.update(piece["turns"].encode())
            loss_hash.update(piece["loss"].encode())
            row["n_turns"] += piece["n_turns"]
            row["loss_chars"] += len(piece["loss"])
            row["formatted_chars"] += piece["formatted_chars"]
        yield row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)

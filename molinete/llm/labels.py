"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from molinete.llm.storage import store
from molinete.llm.text import text_or_empty


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the evaluation holdout, a deterministic one-third split."""
    return crc32(doc_id.cast("string")) % 3 == 1


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `text` and `label`.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels and labels without a document are
    ignored. Texts are deduplicated, keeping the smallest id, and conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sampled = store(
        labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    examples = texts.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    deduplicated = examples.groupBy("doc_id").agg(
        F.max(struct("label", "text")).alias("example")
    )
    return store(deduplicated.select("doc_id", "example.text", "example.label"))

"""Group WARC records into captures, regardless of their location in the archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from molinete.llm.storage import materialize_for_join, store

PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
MAX_NESTED_RECORDS = 64
# Target salt bucket size: the auxiliary records of one capture and type that a single task numbers.
LANE_RECORDS = 100_000


def assemble_captures(
    records: DataFrame, max_nested: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Return captures as rows of `capture_id`, `response`, `requests`, `metadata` and `piece`.

    A capture is a response, revisit or resource record, plus the records linked to it by a
    concurrent-to header, in either direction, directly or through one other record. A record linked
    to several captures is assigned to the nearest, with ties broken by smallest id. Records are
    deduplicated by id.

    Each array is sorted by id and holds at most `max_nested` records. Piece 0 contains the response
    and is usually the only row. Larger captures overflow into rows with higher piece numbers and a
    null response, so no record is dropped. `find_orphan_records` returns the unassigned records.
    """
    records = store(records)
    record = struct(*records.columns)
    record_type = col("record_type")
    primary_records = _select_unique_records(records, PRIMARY_RECORD_TYPES).withColumns(
        {"capture_id": col("record_id"), "piece": lit(0)}
    )
    capture_records = primary_records.unionByName(
        _assign_chunks(store(_find_auxiliary_records(records)), max_nested)
    )

    def collect_records(*types: str) -> Column:
        return array_sort(
            collect_list(when(record_type.isin(*types), record)), _compare_record_ids
        )

    captures = capture_records.groupBy("capture_id", "piece").agg(
        get(collect_records(*PRIMARY_RECORD_TYPES), 0).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    return captures.select("capture_id", "response", "requests", "metadata", "piece")


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Return records outside any capture: unlinked, of an unsupported type or with a null id."""
    records = store(records)
    primary_ids = _select_unique_records(records, PRIMARY_RECORD_TYPES).select(
        "record_id"
    )
    assigned_ids = primary_ids.union(
        _find_auxiliary_records(records).select("record_id")
    )
    return records.join(assigned_ids, "record_id", "anti")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with piece 0 of the capture each revisit refers to, or null."""
    captures = store(captures)
    refers_to = col("response.refers_to")
    first_pieces = captures.filter(col("piece") == 0)
    originals = first_pieces.select(
        col("capture_id").alias("id"), struct("*").alias("original")
    )
    revisits = captures.filter(refers_to.isNotNull()).join(
        originals, refers_to == col("id"), "left"
    )
    non_revisits = captures.filter(refers_to.isNull())
    return revisits.drop("id").unionByName(non_revisits, allowMissingColumns=True)


def _select_unique_records(records: DataFrame, types: tuple[str, ...]) -> DataFrame:
    filtered = records.filter(
        col("record_type").isin(*types) & col("record_id").isNotNull()
    )
    return filtered.dropDuplicates(["record_id"])


def _find_auxiliary_records(records: DataFrame) -> DataFrame:
    """Return the request and metadata records that belong to a capture, with their `capture_id`."""
    return _select_unique_records(records, AUXILIARY_RECORD_TYPES).join(
        _resolve_capture_ids(records), "record_id"
    )


def _assign_chunks(auxiliary_records: DataFrame, max_nested: int) -> DataFrame:
    """Assign each auxiliary record a `piece` number, salting very large captures to avoid skew."""
    group_keys = ["capture_id", "record_type"]
    bucket_counts = auxiliary_records.groupBy(*group_keys).agg(
        ceil(count("*") / LANE_RECORDS).alias("n_lanes")
    )
    joined = auxiliary_records.join(
        materialize_for_join(bucket_counts.filter(col("n_lanes") > 1)),
        group_keys,
        "left",
    )
    n_buckets = coalesce("n_lanes", lit(1))
    salt = pmod(xxhash64("record_id"), n_buckets)
    row_index = (
        row_number().over(Window.partitionBy(*group_keys, salt).orderBy("record_id"))
        - 1
    )
    piece = floor(row_index / max_nested) * n_buckets + salt
    return joined.select(*auxiliary_records.columns, piece.alias("piece"))


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each `record_id` within two hops of a primary record to its `capture_id`."""
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    primary_ids = records.filter(col("record_type").isin(*PRIMARY_RECORD_TYPES)).select(
        "record_id"
    )
    direct = edges.join(primary_ids.toDF("other"), "other", "semi")
    direct = store(direct.groupBy("record_id").agg(F.min("other").alias("capture_id")))
    unresolved = edges.join(
        direct.select("record_id").union(primary_ids), "record_id", "anti"
    )
    indirect = unresolved.join(direct.toDF("other", "capture_id"), "other")
    return direct.union(indirect.groupBy("record_id").agg(F.min("capture_id")))


def _compare_record_ids(one: Column, other: Column) -> Column:
    left_id = one["record_id"]
    right_id = other["record_id"]
    return when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)

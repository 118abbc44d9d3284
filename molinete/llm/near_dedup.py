"""Near-duplicate detection using connected components over word-shingle similarity.

1. Compute SetSketch registers for each text and collapse identical texts into one node.
2. Bucket nodes by LSH band and split the buckets into tiles of bounded size. Each tile also
   includes the bucket's first node as a pivot, so a very large cluster is connected in one pass.
3. Select candidates in each tile by joint likelihood estimates, fetch only their texts, and verify
   edges on the full shingle sets. Only spanning edges are emitted, never all pairs.
4. In split buckets, compare nodes outside the largest component with the rest of the bucket, so
   tiling loses no edges. Large buckets whose texts only share a passage are first pruned with an
   exact similarity bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from molinete.llm.batches import chunked, make_udf, map_groups, map_rows
from molinete.llm.setsketch import hash_shingles
from molinete.llm.storage import materialize_for_join, store, materialize_with_aggregate
from molinete.llm.text import digest, document_key, text_or_empty
from molinete.llm.tiles import SimilarityConfig, screen, verify
from molinete.operators.components import connected_components

TILE_TEXTS = 512

_BUCKET_KEYS = ["band", "bucket"]
_SHINGLES_PER_TEXT = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_TEXTS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the cluster's smallest id (nulls last), and that document is kept. Duplicate
    rows get identical results. A text that is null or has no words forms its own cluster.
    `tile_size` limits how much a task holds in memory and does not affect the result.
    """
    return _with_representatives(docs, similarity, tile_size).select(
        "doc.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        (col("doc") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_TEXTS,
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` cluster, even if that row is duplicated."""
    assignments = (
        _with_representatives(docs, similarity, tile_size)
        .groupBy("doc", "leader")
        .count()
    )
    is_representative = col("doc") == col("leader")
    duplicates = assignments.filter(~is_representative | (col("count") > 1))
    duplicates = materialize_for_join(
        duplicates.select("doc", is_representative.alias("is_leader"))
    )
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduped = rows.join(duplicates, "doc", "anti")
    duplicated_representatives = duplicates.filter("is_leader")
    if not duplicated_representatives.isEmpty():
        deduped = deduped.union(
            rows.join(duplicated_representatives, "doc", "semi").dropDuplicates(["doc"])
        )
    return deduped.select("row.*")


@dataclass(frozen=True)
class _Corpus:
    """Texts keyed by `doc`, plus one `node` per distinct text with its `doc` and sketch."""

    texts: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges per tile, given rows of `tile`, `node`, `component`, `probes`."""
        members = tiles.join(self.nodes.drop("digest"), "node")
        schema = members.schema.toNullable().toDDL()
        candidates = map_groups(
            members, "tile", partial(screen, similarity=self.similarity), schema
        )
        verify_tile = partial(verify, similarity=self.similarity)
        return map_groups(
            self._with_texts(candidates), "tile", verify_tile, "node long, other long"
        )

    def loners(self, members: DataFrame) -> DataFrame:
        """Return members with too many unshared shingles to match any other member."""
        similarity = self.similarity

        def hash_shingles_signed(text: str) -> list[int]:
            return (
                hash_shingles(text, similarity.shingle_words).astype("int64").tolist()
            )

        shingles_udf = make_udf(
            members.sparkSession, hash_shingles_signed, "array<long>"
        )
        nodes = self.nodes.join(members, "node", "semi").select(
            "node", "doc", "n_shingles"
        )
        shingles = self._with_texts(nodes).select(
            "node", explode_outer(shingles_udf("text"))
        )
        doc_freqs = shingles.groupBy("col").agg(
            count("*").alias("n"), F.min("node").alias("node")
        )
        unshared_counts = (
            doc_freqs.filter("n = 1").groupBy("node").count().join(nodes, "node")
        )
        shared_ratio = (col("n_shingles") - col("count")) / col("n_shingles")
        return unshared_counts.filter(shared_ratio < similarity.threshold).select(
            "node"
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        """Replace `doc` with its `text`. If `df` is small, only matching texts are shuffled."""
        df = store(df)
        doc_keys = materialize_for_join(df.select("doc").distinct())
        texts = self.texts.join(doc_keys, "doc", "semi").dropDuplicates(["doc"])
        return df.join(texts, "doc").drop("doc")


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return each row's `doc` key and `n_shingles`, with its cluster's smallest key as `leader`."""
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    sketches = store(_compute_sketches(texts, similarity))
    by_digest = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_sketches = by_digest.agg(F.min("doc").alias("doc"))
    nodes = store(distinct_sketches.withColumn("node", monotonically_increasing_id()))
    components = _find_components(_Corpus(texts, nodes, similarity), tile_size)
    clustered = store(
        _with_component_ids(nodes.select("node", "digest", "doc"), components)
    )
    representatives = materialize_for_join(
        clustered.groupBy("component").agg(F.min("doc").alias("leader"))
    )
    lookup = clustered.join(representatives, "component").select("digest", "leader")
    representative = coalesce("leader", "doc").alias("leader")
    return sketches.join(lookup, "digest", "left").select(
        "doc", "n_shingles", representative
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for chunk in chunked(rows, 64):
            shingle_sets = [
                hash_shingles(row.pop("text"), similarity.shingle_words)
                for row in chunk
            ]
            for row, shingles, registers in zip(
                chunk, shingle_sets, similarity.sketch.registers(shingle_sets)
            ):
                yield row | {
                    "n_shingles": len(shingles),
                    "registers": registers.tobytes(),
                }

    keyed = texts.withColumn("digest", digest(col("text")))
    key_schema = keyed.drop("text").schema.toNullable().toDDL()
    return map_rows(
        keyed, sketch_rows, f"{key_schema}, n_shingles long, registers binary"
    )


def _find_components(corpus: _Corpus, tile_size: int) -> DataFrame:
    """Return the `component` of every `node` with at least one edge."""
    members, max_chunks = materialize_with_aggregate(
        _find_bucket_members(corpus, tile_size), F.max("n_pieces")
    )
    components = _components_from_edges(
        store(corpus.links(_build_pivot_tiles(members)))
    )
    if (max_chunks or 1) == 1:
        return components
    split_members = store(
        _with_component_ids(members.filter("n_pieces > 1"), components)
    )
    mixed_buckets, max_unmatched_chunks = _find_mixed_buckets(split_members, tile_size)
    if max_unmatched_chunks > 1:
        split_members = store(
            split_members.join(
                materialize_for_join(corpus.loners(split_members)), "node", "anti"
            )
        )
        mixed_buckets, max_unmatched_chunks = _find_mixed_buckets(
            split_members, tile_size
        )
    if not max_unmatched_chunks:
        return components
    new_edges, n_edges = materialize_with_aggregate(
        corpus.links(_build_unmatched_tiles(split_members, mixed_buckets)), count("*")
    )
    return (
        _components_from_edges(new_edges.union(components)) if n_edges else components
    )


def _find_bucket_members(corpus: _Corpus, tile_size: int) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's `pivot` and `n_pieces`."""
    width = corpus.similarity.band_registers
    bands = explode(sequence(lit(0), lit(corpus.similarity.n_bands - 1)))
    banded = corpus.nodes.withColumn("band", bands).select(
        "band",
        xxhash64(substring("registers", col("band") * width + 1, width)).alias(
            "bucket"
        ),
        "node",
        ceil(col("n_shingles") / _SHINGLES_PER_TEXT).alias("weight"),
    )
    buckets = banded.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("n_nodes"),
        F.min("node").alias("pivot"),
        ceil(F.sum("weight") / tile_size).alias("n_pieces"),
    )
    return banded.join(
        materialize_for_join(buckets.filter("n_nodes > 1").drop("n_nodes")),
        _BUCKET_KEYS,
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket chunk, replicating the bucket's pivot to each."""
    is_pivot = col("node") == col("pivot")
    chunk_ids = when(is_pivot, _all_chunk_ids("n_pieces")).otherwise(
        array(_chunk_id("n_pieces"))
    )
    assigned = members.withColumn("piece", explode(chunk_ids)).withColumn(
        "component", col("node")
    )
    return _build_tile_rows(assigned, col("piece"), col("piece"), probes=True)


def _find_mixed_buckets(
    split_members: DataFrame, tile_size: int
) -> tuple[DataFrame, int]:
    """Find buckets with unmatched nodes, i.e. nodes outside their largest (`main`) component.

    Also returns the maximum number of chunks that any bucket's unmatched nodes need.
    """
    weights = split_members.groupBy(*_BUCKET_KEYS, "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = weights.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("n_stray_pieces"),
    )
    return materialize_with_aggregate(
        buckets.filter("n_stray_pieces > 0"), zeroifnull(F.max("n_stray_pieces"))
    )


def _build_unmatched_tiles(
    split_members: DataFrame, mixed_buckets: DataFrame
) -> DataFrame:
    """Build tiles that pair each chunk of unmatched nodes with every chunk of their bucket."""
    members = split_members.join(mixed_buckets, _BUCKET_KEYS)
    unmatched = members.filter(col("component") != col("main"))
    unmatched = unmatched.withColumn("piece", explode(_all_chunk_ids("n_pieces")))
    targets = members.withColumn("piece", explode(_all_chunk_ids("n_stray_pieces")))
    return _build_tile_rows(
        unmatched, _chunk_id("n_stray_pieces"), col("piece"), probes=True
    ).union(
        _build_tile_rows(targets, col("piece"), _chunk_id("n_pieces"), probes=False)
    )


def _chunk_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_chunk_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _build_tile_rows(
    members: DataFrame, probe_chunk: Column, target_chunk: Column, probes: bool
) -> DataFrame:
    tile = struct(
        *_BUCKET_KEYS, probe_chunk.alias("across"), target_chunk.alias("down")
    )
    return members.select(
        tile.alias("tile"), "node", "component", lit(probes).alias("probes")
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    nodes = edges.select(explode(array("node", "other")).alias("node")).distinct()
    return store(connected_components(nodes, edges))


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))

"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from molinete.sources.scratch import materialize, materialize_with_metric


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with a `component` ID shared by all nodes connected to it.

    `edges` is undirected, with the columns `node` and `other`. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node among itself and
    its neighbours. Each iteration shrinks the graph by a constant factor, regardless of diameter.
    """
    labels = nodes.select("node", col("node").alias("component"))
    for iteration in count():
        remaining_edges = (
            edges.filter(col("node") != col("other")).select("node", "other").distinct()
        )
        edges, n_edges = materialize_with_metric(remaining_edges, F.count("*"))
        if not n_edges:
            return labels
        node_mapping = materialize(_merge_targets(edges, iteration))
        labels = _relabel_nodes(labels, "component", node_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", node_mapping), "other", node_mapping
        )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint (`source`) to the lowest-hash `target` among itself and its neighbours."""
    endpoints = ["node", "other"]
    ranked = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("target")
        )
        for endpoint in endpoints
    ]
    candidates = edges.select(explode(array(*endpoints)), least(*ranked)).toDF(
        "source", "offer"
    )
    return candidates.groupBy("source").agg(F.min("offer")["target"].alias("target"))


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined = df.join(node_mapping, col(column) == col("source"), "left")
    return joined.withColumn(column, coalesce("target", column)).drop(
        "source", "target"
    )

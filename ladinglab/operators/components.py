"""Connected components, for grouping transitively linked nodes.

The graph is contracted until no edges remain (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each pass ranks nodes by a seeded hash and merges every node into the
lowest-ranked node that union-find connects it to within any block of edges. The candidates include
its neighbours, so a constant fraction of nodes is eliminated on average and even a long path takes
a logarithmic number of passes. Skew from high-degree nodes is handled by partial aggregation and,
in joins, by adaptive query execution.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ladinglab.functions.expressions import named_columns
from ladinglab.sources.scratch import materialize, materialized
from ladinglab.sources.shipping import distribute_library

_BLOCK_BYTES = 16 << 20


@materialized
def link_by_shared_key(memberships: DataFrame) -> DataFrame:
    """Map `(node, key)` rows to `(node, component)`, connecting nodes that share a key.

    Isolated nodes are omitted, and each component is identified by its smallest node.
    """
    return _contract(star_edges(memberships))


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node linked by undirected edges `(a, b)` with the smallest node in its component."""
    return _contract(edges)


def star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges `(a, b)` from each `key`'s smallest `node` to the rest, avoiding an all-pairs join."""
    memberships = memberships.filter("node IS NOT NULL AND key IS NOT NULL")
    hubs = (
        memberships.groupBy("key")
        .agg(*named_columns(hub="min(node)", last="max(node)"))
        .filter("hub < last")
        .drop("last")
    )
    joined = memberships.join(materialize(hubs), "key")
    return joined.filter("hub != node").selectExpr("hub AS a", "node AS b")


def union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of `range(num_nodes)` via edges `(a[i], b[i])`."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into blocks of at least `block_bytes`; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract(edges: DataFrame) -> DataFrame:
    distribute_library(edges.sparkSession)
    edges = _normalize_edges(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_pick_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = materialize(
            mapping.join(final_labels, "component", "left").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    min_nodes = materialize(
        labels.groupBy("component").agg(*named_columns(smallest="min(node)"))
    )
    return labels.join(min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The first pass uses natural node order, which collapses stars centred on their smallest node.
    rank_exprs = [
        f"{f'xxhash64({seed}, {endpoint})' if seed else '0L'} AS {endpoint}_turn"
        for endpoint in "ab"
    ]
    node_type = dict(edges.dtypes)["a"]
    return (
        edges.selectExpr("a", "b", *rank_exprs)
        .mapInArrow(_block_roots, f"node {node_type}, turn bigint, root {node_type}")
        .groupBy("node")
        .agg(*named_columns(component="min(struct(turn, root)).root"))
    )


def _block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _BLOCK_BYTES):
        endpoints = pa.concat_tables(
            pa.table({"turn": block[f"{endpoint}_turn"], "node": block[endpoint]})
            for endpoint in "ab"
        )
        distinct_nodes = endpoints.group_by(
            ["turn", "node"], use_threads=False
        ).aggregate([])
        sorted_nodes = distinct_nodes.sort_by(
            [("turn", "ascending"), ("node", "ascending")]
        )
        ranks, nodes = (
            sorted_nodes[name].combine_chunks() for name in ("turn", "node")
        )
        a, b = (
            pc.index_in(block[endpoint], nodes).to_numpy().astype(np.int64)
            for endpoint in "ab"
        )
        roots = union_find(a, b, len(nodes))
        yield pa.record_batch(
            {"node": nodes, "turn": ranks.take(roots), "root": nodes.take(roots)}
        )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize_with_metrics
from venuerec.runtime.sizing import materialize_unless_scan

# Number of Arrow batches (10,000 edges each by default) that a task contracts in memory at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the undirected edges (a, b).

    The label is an arbitrary member of the component. Nodes with only self-loops are omitted.
    Each pass merges every node into the lowest-hash node it can reach within any chunk of edges,
    which covers all its neighbours. This shrinks the graph by a constant factor regardless of its
    shape, so even a long chain takes a logarithmic number of passes.
    """
    edges = materialize_unless_scan(edges.filter("a != b"))
    mappings = []
    while edges is not None:
        mapping, edges = _contract_edges(edges, seed=len(mappings))
        mappings.append(mapping)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.selectExpr("node AS component", "component AS merged_into")
        labels = lookup_join(mapping, next_labels, ["component"], "left").selectExpr(
            "node", "nvl(merged_into, component) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame | None]:
    """Run one contraction pass. Return (node, component) and the remaining edges between components, or None.

    The edges themselves are never shuffled: each chunk is reduced to one link from each node to its local
    representative (`leader`), so even a high-degree node emits only one row per chunk. Edges must be in a
    deterministic order, from a scan or a sort, so that a retried task forms the same chunks.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
    )
    node_window = Window.partitionBy("node").orderBy("hash", "leader")
    links, metrics = materialize_with_metrics(
        hashed.mapInArrow(
            _find_local_representatives,
            f"node {node_type}, hash bigint, leader {node_type}",
        )
        .withColumns(
            {
                "component": F.first("leader").over(node_window),
                "rank": F.row_number().over(node_window),
            }
        )
        .drop("hash"),
        "links",
        crossing=F.expr("count_if(leader != component)"),
    )
    mapping = links.filter("rank = 1").select("node", "component")
    if not metrics["crossing"]:
        return mapping, None
    leader_edges = links.selectExpr("component AS a", "leader").distinct()
    cross_edges = lookup_join(
        leader_edges, mapping.toDF("leader", "b"), ["leader"]
    ).filter("a != b")
    remaining_edges = cross_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    return mapping, remaining_edges.sortWithinPartitions("a", "b")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the lowest-hash node in its connected component."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate(
            [batch[column] for column in ("hash_a", "hash_b") for batch in chunk]
        )
        hash_order = np.argsort(hashes)
        leaders = hash_order[
            min_component_labels(
                *np.argsort(hash_order)[codes].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "hash": hashes[leaders],
                "leader": nodes.take(leaders),
            }
        )


def min_component_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each node in `range(size)` with the smallest node in its component, given the edges (a, b)."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_cross_edge = roots[a] != roots[b]
        a = roots[a[is_cross_edge]]
        b = roots[b[is_cross_edge]]
    return roots

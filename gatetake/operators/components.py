"""Connected components by randomised contraction.

Each iteration contracts the connected nodes within a chunk of edges into one root. A node that spans several
chunks adds edges between its roots, and those edges form the next iteration's smaller graph. Roots are chosen
by a hash reseeded on every iteration, so a constant fraction of the nodes is expected to be eliminated each time
and even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Any chunking is correct, so the edges of a high-degree node can be split across many tasks,
and a graph that fits in one chunk is finished in one more iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.joins import lookup_join
from gatetake.storage.scratch import materialize, materialize_measured

CHUNK_EDGES = 2_000_000


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to its root: the node with the lowest hash that is reachable within the chunk."""
    nodes = np.concatenate([edges["a"], edges["b"]])
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = nodes[first_indices]
    endpoints = ranks.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _contract_edges(
    edges_df: DataFrame, seed: int, chunk_edges: int, is_single_chunk: bool
) -> DataFrame:
    """Run one contraction and return each node's sorted `roots`, at most one per chunk containing the node."""

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield _merge_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _merge_chunk(pa.Table.from_batches(chunk))

    # For a fixed seed this hash is a permutation of the 64-bit integers, so there are no collisions.
    hashed_df = edges_df.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    keyed_df = hashed_df.withColumn("owner", F.greatest("hash_a", "hash_b"))
    partitioned_df = (
        keyed_df.coalesce(1) if is_single_chunk else keyed_df.hint("rebalance", "owner")
    )
    return (
        # Sort so that a retried task produces the same chunks.
        partitioned_df.sortWithinPartitions("owner", "a", "b")
        .mapInArrow(merge_chunks, "node bigint, root bigint")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )


def connected_components(
    edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with two bigint columns.

    Returns one row per `node` that is connected to another node. `component` is the id of an arbitrary
    representative node, shared by all nodes in that component.
    """
    edges_df = edges_df.toDF("a", "b").filter("a <> b")
    mappings = []
    is_single_chunk = False
    n_remaining_edges = F.sum(F.size("roots") - 1).alias("n_edges")
    while True:
        contracted_df = _contract_edges(
            edges_df, len(mappings), chunk_edges, is_single_chunk
        )
        roots_df, metrics = materialize_measured(
            contracted_df, "components", n_remaining_edges
        )
        mappings.append(roots_df.selectExpr("node", "roots[0] AS component"))
        if not metrics["n_edges"]:
            break
        is_single_chunk = metrics["n_edges"] < chunk_edges
        edges_df = (
            roots_df.selectExpr("roots[0] AS a", "explode(roots) AS b")
            .filter("a <> b")
            .distinct()
        )

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("component", "merged"), "component"
        )
        labels_df = materialize(
            joined_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            ),
            "components",
        )
    return labels_df

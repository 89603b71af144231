"""Compute connected components of a graph of any size by iterative contraction.

Each iteration partitions the edges, and every task contracts each locally connected set of nodes
into one root. A node with edges in several partitions links their roots, and these links form the
next, smaller graph. Roots are chosen by a hash that is reseeded every iteration, so even a long
chain shrinks by a constant factor each time (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from logweir.sources.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task merges this many Arrow batches at a time, which bounds its memory.
_BATCHES_PER_CHUNK = 100

# At or below this edge count, one task finishes the graph in a single iteration.
_FINAL_ROUND_MAX_EDGES = 100_000


def connected_components(
    edges: DataFrame, final_round_max_edges: int = _FINAL_ROUND_MAX_EDGES
) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `other`) with its `component`.

    Nodes are non-null strings. The label is an arbitrary member of the component.
    """
    levels: list[DataFrame] = []
    edges = checkpoint(edges)
    while (num_edges := edges.count()) or not levels:
        contracted_df = checkpoint(
            _contract_edges(edges, len(levels), num_edges <= final_round_max_edges)
        )
        levels.append(
            contracted_df.filter("root = component").select("node", "component")
        )
        edges = contracted_df.filter("root != component").selectExpr(
            "root AS node", "component AS other"
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS label")
        joined_df = level.join(parent_labels, "component", "left")
        labels = checkpoint(
            joined_df.selectExpr("node", "nvl(label, component) AS component")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int, is_final_round: bool) -> DataFrame:
    """Return each node with every locally assigned `root`, and their minimum as `component`."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    ).distinct()
    # Range partitioning co-locates a node's edges but still splits those of high-degree nodes.
    # The full sort keeps the roots deterministic across task retries.
    partitioned_edges = (
        symmetric_edges.repartition(1)
        if is_final_round
        else symmetric_edges.repartitionByRange("node", "other")
    )
    return (
        partitioned_edges.sortWithinPartitions("node", "other")
        .withColumns(
            {
                f"{endpoint}_draw": xxhash64(lit(seed), endpoint)
                for endpoint in ("node", "other")
            }
        )
        .mapInArrow(_merge_partition_edges, "node string, root string")
        .distinct()
        .withColumn("component", F.min("root").over(Window.partitionBy("node")))
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays(
            [edges["node"], edges["other"]]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.r_[
            edges["node_draw"].to_numpy(), edges["other_draw"].to_numpy()
        ]
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        roots = _find_component_roots(
            len(nodes), *np.split(np.argsort(hash_order)[node_indices], 2)
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `0 .. num_nodes - 1` to the smallest node in its component."""
    root = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    return root

"""Connected components for graphs made up mostly of star subgraphs and small clusters."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graphs import connected_components
from tillwise.session import get_shuffle_partitions
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in materialized ``(node, other)`` bigint edges.

    Each task first contracts a bounded partition of the edges, so ``connected_components`` only
    iterates over clusters that span partitions. Range partitioning keeps a small star centred on
    ``other`` together and spreads a very large one evenly.
    """
    n_tasks = max(
        get_shuffle_partitions(edges.sparkSession), edges.count() // EDGES_PER_TASK + 1
    )
    partitioned = edges.select("node", "other").repartitionByRange(
        n_tasks, "other", "node"
    )
    local_roots = materialize(
        partitioned.mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    roots = aggregate_for_skew_join(
        local_roots,
        ["node"],
        F.min("root").alias("lowest"),
        F.count("*").alias("n_roots"),
    )
    root_edges = local_roots.join(roots.filter("n_roots > 1"), "node").select(
        "root", "lowest"
    )
    components = connected_components(materialize(root_edges.toDF("node", "other")))
    return roots.join(components.toDF("lowest", "component"), "lowest", "left").select(
        "node", F.coalesce("component", "lowest").alias("component")
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its lowest connected node, using union-find with path compression."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})

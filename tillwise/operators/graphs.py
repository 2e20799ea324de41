"""Transitive closure and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage. This truncates the query plan and limits
recomputation after an executor failure to that executor's partitions of one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize, release


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return all distinct ``(node, ancestor)`` pairs of a ``(node, parent)`` table.

    A node is its own ancestor. A null or unknown parent ends a path, and cycles are allowed.
    Each iteration doubles the maximum path length until no new pairs are found.
    """
    nodes = parents.select("node", F.col("node").alias("ancestor"))
    edges = parents.select("node", F.col("parent").alias("ancestor")).join(
        nodes.select("ancestor"), "ancestor", "left_semi"
    )
    # After n iterations, "is_stride" marks the ancestor exactly 2^n levels up.
    paths = _merge_paths(
        nodes.withColumn("is_stride", F.lit(False)),
        edges.withColumn("is_stride", F.lit(True)),
    )
    prev_n_paths, n_paths = 0, paths.count()
    while n_paths > prev_n_paths:
        strides = paths.filter("is_stride").select(
            "node", F.col("ancestor").alias("via")
        )
        extended = strides.join(paths.withColumnRenamed("node", "via"), "via").drop(
            "via"
        )
        prev_paths = paths
        paths = _merge_paths(paths.withColumn("is_stride", F.lit(False)), extended)
        release(prev_paths)
        prev_n_paths, n_paths = n_paths, paths.count()
    return paths.drop("is_stride")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in an undirected ``(node, other)`` edge list.

    A component is labelled with one of its nodes. Each iteration maps every node to the
    lowest-hash node among itself and its neighbours, which shrinks even a long chain by a
    constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    for seed in count():
        mapping = _merge_into_neighbours(edges, seed)
        mappings.append(mapping)
        contracted = materialize(
            edges.join(mapping, "node")
            .join(mapping.toDF("other", "other_component"), "other")
            .filter(F.col("component") != F.col("other_component"))
            .select(
                F.least("component", "other_component").alias("node"),
                F.greatest("component", "other_component").alias("other"),
            )
            .distinct()
        )
        if seed > 0:
            release(edges)
        edges = contracted
        if edges.isEmpty():
            release(edges)
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _merge_paths(existing_paths: DataFrame, new_paths: DataFrame) -> DataFrame:
    paths = existing_paths.unionByName(new_paths).groupBy("node", "ancestor")
    return materialize(paths.agg(F.bool_or("is_stride").alias("is_stride")))


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    ]
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
    )

"""A recommender that clusters customers by purchase preference.

Products and customers are alternately assigned to the cluster where their purchase count most
exceeds the expected count, which increases the graph's bipartite modularity (Barber, 2007). Each
step counts every purchase once and makes no pairwise comparisons, so an iteration is linear.

The number of clusters is inferred from the data. That is why this is used rather than matrix
factorisation, whose fixed rank merges niche preferences as the catalogue grows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import Baskets
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.recommend import (
    RECOMMENDATIONS_PER_CUSTOMER,
    select_top_recommendations,
    get_top_unpurchased_products,
)
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources.scratch import materialize, release

NUM_ITERATIONS = 3
# Weight on the expected count. Without it, modularity would merge small clusters into large ones.
RESOLUTION = 4
# Smooth each cluster with this many average customers, so small ones shrink towards best sellers.
PRIOR_CUSTOMERS = 5


def fit_preference_clusters(
    baskets: Baskets, n_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Cluster customers (``basket``), returning their ``n_bought``, ``group`` and its ``size``."""
    edges = baskets.members.select("basket", "code", "n")
    customers = aggregate_for_skew_join(
        edges, ["basket"], F.count("*").alias("n_bought")
    )
    purchases = materialize(edges.join(customers, "basket"))
    n_purchases, n_customers = purchases.agg(
        F.count("*"), F.count_distinct("basket")
    ).first()
    # Seed with the product whose buyer count is nearest the geometric mean of 1 and n_customers.
    log_distance = F.abs(F.log("n") - math.log1p(n_customers) / 2)
    seeds = top_k_per_group(purchases, ["basket"], 1, [log_distance, "code"])
    clusters = materialize(
        seeds.select("basket", "n_bought", F.col("code").alias("group"))
    )
    for _ in range(n_iterations):
        for node_col, degree_col, neighbour_col in (
            ("code", "n", "basket"),
            ("basket", "n_bought", "code"),
        ):
            labelled_edges = purchases.join(
                clusters.select(neighbour_col, "group"), neighbour_col
            )
            previous = clusters
            clusters = materialize(
                _assign_clusters(labelled_edges, node_col, degree_col, n_purchases)
            )
            release(previous)
    release(purchases)
    sizes = aggregate_for_skew_join(clusters, ["group"], F.count("*").alias("size"))
    return materialize(clusters.join(sizes, "group"))


def recommend_by_cluster(
    baskets: Baskets,
    clusters: DataFrame,
    best_sellers: DataFrame,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Recommend ``k`` new products per customer, scored by their cluster's smoothed purchase rate.

    ``best_sellers`` is the output of ``get_best_seller_candidates``. It covers products with no
    purchases in the cluster, since their rates are proportional to overall popularity.
    """
    prior_per_buyer = PRIOR_CUSTOMERS / max(clusters.count(), 1)

    def compute_purchase_rate(cluster_buyers: Column, total_buyers: Column) -> Column:
        return (cluster_buyers + total_buyers * prior_per_buyer) / (
            F.col("size") + PRIOR_CUSTOMERS
        )

    cluster_scores = (
        baskets.members.join(clusters, "basket")
        .groupBy("group", "size", "code", "n")
        .agg(compute_purchase_rate(F.count("*"), F.col("n")).alias("score"))
    )
    fallback_candidates = best_sellers.join(clusters, "basket").select(
        "basket", "code", compute_purchase_rate(F.lit(0), F.col("score")).alias("score")
    )
    candidates = (
        get_top_unpurchased_products(
            baskets, clusters.drop("size"), cluster_scores, k, ["group"]
        )
        .unionByName(fallback_candidates)
        .groupBy("basket", "code")
        .agg(F.max("score").alias("score"))
    )
    return select_top_recommendations(baskets, candidates, k)


def _assign_clusters(
    labelled_edges: DataFrame, node_col: str, degree_col: str, n_purchases: int
) -> DataFrame:
    """Assign each node to the cluster with the highest modularity gain.

    ``labelled_edges`` holds purchases labelled with the ``group`` of the neighbouring node.
    """
    edge_counts = labelled_edges.groupBy(node_col, degree_col, "group").agg(
        F.count("*").alias("n_links")
    )
    volumes = aggregate_for_skew_join(
        edge_counts, ["group"], F.sum("n_links").alias("volume")
    )
    expected_edges = F.col("volume") / max(n_purchases, 1) * F.col(degree_col)
    gain = F.col("n_links") - RESOLUTION * expected_edges
    assignments = top_k_per_group(
        edge_counts.join(volumes, "group"), [node_col], 1, [gain.desc(), "group"]
    )
    return assignments.select(node_col, degree_col, "group")

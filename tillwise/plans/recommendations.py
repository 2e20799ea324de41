"""Product similarity and per-customer recommendations."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits, recommend, similarity, tastes
from tillwise.operators.baskets import Baskets
from tillwise.operators.forecast import TRAIN_END
from tillwise.operators.ranking import union_with_label
from tillwise.operators.recommend import RECOMMENDATIONS_PER_CUSTOMER, PurchaseSplit
from tillwise.operators.similarity import EXPORTED_LIST_LENGTH
from tillwise.operators.star import get_order_product_pairs, build_sales_lines
from tillwise.session import bounded_memory, create_literal_df
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECOMMENDATION_TABLE = "fact_recommendation"
MATRIX_SIZE_TABLE = "interaction_matrix_size"
INVALID_NAMES_TABLE = "invalid_name_audit"
OVERLAPS_TABLE = "anchor_overlaps"
DEFAULT_ANCHOR = "Guincho Tirvane 4100"


def build_recommendation_table(
    sales: DataFrame,
    k: int = EXPORTED_LIST_LENGTH,
    anchors: Sequence[str] | None = None,
) -> DataFrame:
    """Build the rows of ``RECOMMENDATION_TABLE`` for all product names, or only for ``anchors``."""
    anchors_df = None
    if anchors is not None:
        anchors_df = create_literal_df(
            sales.sparkSession, [(name,) for name in anchors], "product string"
        )
    return similarity.recommendation_fact(
        Baskets.index(similarity.interactions(sales)), k, anchors_df
    )


def customer_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (customer, product name) interactions used to build recommendations."""
    return similarity.interactions(build_sales_lines(Erp.open(spark, folder)))


def interaction_matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of the customer-product interaction matrix and whether it is binary."""
    return similarity.interaction_stats(customer_product_pairs(spark, folder))


def similar_products_report(
    spark: SparkSession,
    folder: str,
    anchor: str = DEFAULT_ANCHOR,
    k: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Rank the products most similar to ``anchor``, before and after excluding invalid names.

    Also writes three tables: the interaction matrix size, the products with invalid names and
    their buyers, and each product's overlap with the anchor.
    """
    erp = Erp.open(spark, folder)
    purchases = materialize(
        build_sales_lines(erp)
        .dropna(subset=["customer_id", "product"])
        .select("customer_id", "product", "product_id")
        .distinct()
    )
    interactions = similarity.interactions(purchases)
    tables = Warehouse(spark, target).store_all(
        {
            MATRIX_SIZE_TABLE: similarity.matrix_size(interactions),
            INVALID_NAMES_TABLE: audits.invalid_name_audit(erp, purchases),
            OVERLAPS_TABLE: similarity.overlaps_with(interactions, anchor),
        }
    )
    log.info("matrix size: %s", tables[MATRIX_SIZE_TABLE].first().asDict())
    overlaps = tables[OVERLAPS_TABLE]
    invalid_names = tables[INVALID_NAMES_TABLE]
    rankings = {
        "all": similarity.similar_items(overlaps, anchor, k),
        "clean": similarity.similar_items(overlaps, anchor, k, exclude=invalid_names),
    }
    return union_with_label("ranking", rankings).select(
        "ranking", "rank", "product", "similarity"
    )


def product_similarity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity of every pair of products with a common buyer."""
    return similarity.item_similarity(_build_customer_baskets(spark, folder))


def approx_similar_products(
    spark: SparkSession, folder: str, threshold: float = 0.4
) -> DataFrame:
    """Find highly similar product pairs in a catalogue too large for an all-pairs comparison."""
    return similarity.strongly_similar_items(
        _build_customer_baskets(spark, folder), threshold
    )


def export_recommendation_table(
    spark: SparkSession,
    folder: str,
    k: int = EXPORTED_LIST_LENGTH,
    target: str | None = None,
    anchors: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the dashboard table with the top ``k`` similar products for each product.

    If ``anchors`` is given, the table contains recommendations for those product names only.
    """
    recommendations = build_recommendation_table(
        build_sales_lines(Erp.open(spark, folder)), k, anchors or None
    )
    return Warehouse(spark, target).store(RECOMMENDATION_TABLE, recommendations)


def clean_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` similar products for each product, excluding invalid product names."""
    erp = Erp.open(spark, folder)
    baskets = Baskets.index(
        similarity.interactions(build_sales_lines(erp)),
        exclude=audits.find_invalid_product_names(erp.products, erp.categories),
    )
    return similarity.full_lists(baskets, k)


def bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find products that co-occur in orders, to distinguish purchase affinity from popularity."""
    erp = Erp.open(spark, folder)
    with bounded_memory(erp.items):
        baskets = Baskets.index(get_order_product_pairs(erp), "order_id")
        return materialize(similarity.neighbour_lists(baskets, k))


def product_families(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Group mutual nearest neighbours into product families for bundling and range planning."""
    with bounded_memory(Erp.open(spark, folder).items):
        baskets = Baskets.index(customer_product_pairs(spark, folder))
        return materialize(similarity.product_families(baskets, k))


def customer_recommendations(
    spark: SparkSession, folder: str, k: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Recommend unpurchased products to each customer by similarity to their past purchases."""
    with bounded_memory(Erp.open(spark, folder).items):
        baskets = Baskets.index(customer_product_pairs(spark, folder))
        return materialize(recommend.recommend_similar_products(baskets, k))


def recommendation_holdout(
    spark: SparkSession,
    folder: str,
    train_end: date = TRAIN_END,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Compare holdout hit rates of similarity-based recommendations and a best-seller baseline."""
    erp = Erp.open(spark, folder)
    with bounded_memory(erp.items):
        purchases = PurchaseSplit.at(build_sales_lines(erp), train_end)
        baskets = Baskets.index(purchases.training)
        recs_by_method = {
            "similar": recommend.recommend_similar_products(baskets, k),
            "popular": recommend.recommend_best_sellers(baskets, k),
        }
        return materialize(
            recommend.compute_hit_rates(recs_by_method, purchases.held_out())
        )


def learned_recommendations(
    spark: SparkSession,
    folder: str,
    train_end: date = TRAIN_END,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Recommend unpurchased products per customer by preference cluster; log holdout hit rates."""
    recommendations, hit_rates = _train_and_evaluate(spark, folder, train_end, k)
    for row in hit_rates.collect():
        log.info("recommendation hits: %s", row.asDict())
    return recommendations


def learned_recommendation_hits(
    spark: SparkSession,
    folder: str,
    train_end: date = TRAIN_END,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Compare holdout hit rates of cluster-based recommendations and a best-seller baseline."""
    return _train_and_evaluate(spark, folder, train_end, k)[1]


def _train_and_evaluate(
    spark: SparkSession, folder: str, train_end: date, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return cluster-based recommendations and one hit-rate row each for them and best sellers."""
    erp = Erp.open(spark, folder)
    with bounded_memory(erp.items):
        purchases = PurchaseSplit.at(build_sales_lines(erp), train_end)
        baskets = Baskets.index(purchases.training)
        best_sellers = materialize(recommend.get_best_seller_candidates(baskets, k))
        clusters = tastes.fit_preference_clusters(baskets)
        cluster_recs = materialize(
            tastes.recommend_by_cluster(baskets, clusters, best_sellers, k)
        )
        recs_by_method = {
            "learned": cluster_recs,
            "popular": recommend.select_top_recommendations(baskets, best_sellers, k),
        }
        return cluster_recs, materialize(
            recommend.compute_hit_rates(recs_by_method, purchases.held_out())
        )


def _build_customer_baskets(spark: SparkSession, folder: str) -> Baskets:
    with bounded_memory(Erp.open(spark, folder).items):
        return Baskets.index(customer_product_pairs(spark, folder))

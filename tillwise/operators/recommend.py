"""Product recommendations per customer, and their evaluation on held-out purchases.

Every recommender returns ``(customer_id, rank, product, score)`` and excludes products that the
customer has already purchased.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import tallies
from tillwise.functions.arithmetic import safe_divide
from tillwise.functions.packing import packed
from tillwise.operators.baskets import Baskets
from tillwise.operators.ranking import with_running_totals, union_all, top_k_per_group
from tillwise.operators.similarity import EXPORTED_LIST_LENGTH, exported_similarity
from tillwise.session import get_shuffle_partitions
from tillwise.skew import repartition_with_salting, aggregate_for_skew_join
from tillwise.sources.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 5
_SCORE_SCALE = 10_000
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class PurchaseSplit:
    """A temporal train/test split of customer-product pairs by first purchase date."""

    training: DataFrame
    later: DataFrame

    @classmethod
    def at(cls, sales: DataFrame, train_end: date) -> "PurchaseSplit":
        first_purchases = materialize(
            sales.filter(
                F.isnotnull("customer_id") & F.isnotnull("product") & F.isnotnull("day")
            )
            .groupBy("customer_id", "product")
            .agg((F.min("day") <= train_end).alias("is_training"))
        )
        is_training = F.col("is_training")
        return cls(
            first_purchases.filter(is_training).drop("is_training"),
            first_purchases.filter(~is_training).drop("is_training"),
        )

    def held_out(self) -> DataFrame:
        """Return the test pairs, excluding cold-start customers and products unseen in training."""
        pairs = self.later
        for join_key in ("customer_id", "product"):
            pairs = pairs.join(
                aggregate_for_skew_join(self.training, [join_key]),
                join_key,
                "left_semi",
            )
        return pairs


def recommend_similar_products(
    baskets: Baskets,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
    n_neighbours: int = EXPORTED_LIST_LENGTH,
) -> DataFrame:
    """Recommend products by the sum of their exported similarities to the customer's purchases."""
    scaled_similarity = (exported_similarity() * _SCORE_SCALE).cast("bigint")
    neighbours = materialize(
        baskets.with_similarity(baskets.nearest(n_neighbours))
        .withColumn("mark", scaled_similarity + 1)
        .groupBy("code")
        .agg(F.listagg(packed("other", "mark")).alias("entries"))
    )
    # Append each purchased product with a sentinel mark of 0 to exclude it in the same pass.
    purchases = baskets.members.join(neighbours, "code", "left").withColumn(
        "mark", F.lit(0)
    )
    entries = F.concat(F.coalesce("entries", F.lit(b"")), packed("code", "mark")).alias(
        "entries"
    )
    by_customer = repartition_with_salting(
        purchases, F.col("basket"), F.col("n_chunks"), F.col("code"), entries
    )
    score = F.sum("points").cast("decimal(20,0)") / _SCORE_SCALE
    candidates = (
        by_customer.mapInArrow(
            partial(tallies.highest_points, k=k), tallies.POINTS_COLUMNS
        )
        .groupBy(F.col("owner").alias("basket"), F.col("other").alias("code"))
        .agg(
            score.cast("decimal(18,4)").alias("score"),
            F.bool_or("is_barred").alias("is_bought"),
        )
    )
    return select_top_recommendations(
        baskets, candidates.filter(~F.col("is_bought")), k
    )


def recommend_best_sellers(
    baskets: Baskets, k: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Recommend the products with the most buyers, as a popularity baseline."""
    return select_top_recommendations(
        baskets, get_best_seller_candidates(baskets, k), k
    )


def get_best_seller_candidates(baskets: Baskets, k: int) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, scored by overall buyer count."""
    customers = baskets.members.groupBy("basket").agg(F.count("*").alias("n_bought"))
    scores = baskets.products.select("code", F.col("n").alias("score"))
    return get_top_unpurchased_products(baskets, customers, scores, k)


def get_top_unpurchased_products(
    baskets: Baskets,
    customers: DataFrame,
    scores: DataFrame,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(basket, code, score)`` for each customer's top ``k`` unpurchased products.

    ``scores`` holds one ``(code, score)`` list per value of ``by``, shared by many customers.
    A customer with ``n_bought`` products needs only the list's top ``n_bought + k`` ranks,
    so the cost is linear in purchases, not in customers times products.
    The ranks are split into chunks, which spreads a high-volume customer over many tasks.
    """
    ranked = with_running_totals(scores, _score_sort_order(), {"place": F.lit(1)}, by)
    max_rank = F.col("n_bought") + k
    start = F.col("start")
    chunk_ranks = F.sequence(start, F.least(start + _CHUNK_SIZE - 1, max_rank))
    unpurchased = (
        customers.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_CHUNK_SIZE)))
        )
        .repartition(get_shuffle_partitions(scores.sparkSession), "basket", "start")
        .select("basket", *by, F.explode(chunk_ranks).alias("place"))
        .join(ranked, [*by, "place"])
        .join(baskets.members.hint("merge"), ["basket", "code"], "left_anti")
    )
    return top_k_per_group(unpurchased, ["basket"], k, _score_sort_order()).select(
        "basket", "code", "score"
    )


def select_top_recommendations(
    baskets: Baskets, candidates: DataFrame, k: int
) -> DataFrame:
    """Keep the top ``k`` ``(basket, code, score)`` rows per customer, breaking ties by name."""
    return (
        top_k_per_group(candidates, ["basket"], k, _score_sort_order())
        .join(baskets.products, "code")
        .select(F.col("basket").alias("customer_id"), "rank", "product", "score")
    )


def compute_hit_rates(
    recommendations: Mapping[str, DataFrame], held_out: DataFrame
) -> DataFrame:
    """Compute each ``method``'s hits on held-out pairs and the fraction of customers with a hit."""
    held_out = materialize(held_out)
    n_customers = held_out.agg(F.count_distinct("customer_id")).scalar()
    hits = union_all(
        recommended.join(held_out, ["customer_id", "product"], "left_semi").agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_hits"),
            F.count_distinct("customer_id").alias("n_served"),
        )
        for method, recommended in recommendations.items()
    )
    return hits.withColumn("n_customers", n_customers).select(
        "method",
        "n_customers",
        "n_hits",
        safe_divide(F.col("n_served"), F.col("n_customers")).alias("hit_rate"),
    )


def _score_sort_order() -> list[Column]:
    return [F.desc("score"), F.asc("code")]

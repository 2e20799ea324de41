"""Customer value and loyalty reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import loyalty, measures, retention, segments
from tillwise.operators.loyalty import COHORT_SIZE, MIN_CATEGORIES
from tillwise.operators.star import build_sales_lines, get_sales_for_customers
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize


def customer_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, order frequency and average order value per customer."""
    return loyalty.customer_metrics(Erp.open(spark, folder).orders)


def customer_category_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct categories each customer has purchased from."""
    return loyalty.category_diversity(build_sales_lines(Erp.open(spark, folder)))


def diversity_pass_rate(
    spark: SparkSession, folder: str, min_categories: int = MIN_CATEGORIES
) -> DataFrame:
    """Compute the share of customers who meet the loyalty ranking's category threshold."""
    sales = build_sales_lines(Erp.open(spark, folder))
    return loyalty.diversity_pass_rate(sales, min_categories)


def loyal_customers(
    spark: SparkSession,
    folder: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` customers by average order value who meet the category threshold."""
    erp = Erp.open(spark, folder)
    return loyalty.loyal_customers(
        erp.orders, build_sales_lines(erp), min_categories, k
    )


def loyal_cohort_categories(
    spark: SparkSession,
    folder: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Rank categories by units sold to loyal customers."""
    erp = Erp.open(spark, folder)
    cohort = loyal_customers(spark, folder, min_categories, k)
    return loyalty.rank_categories_by_units(
        get_sales_for_customers(erp, cohort), erp.categories
    )


def loyalty_sensitivity(
    spark: SparkSession,
    folder: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Rank loyal customers under three status filters to show the effect of incomplete orders."""
    erp = Erp.open(spark, folder)
    return loyalty.loyalty_sensitivity(
        erp.orders, build_sales_lines(erp), min_categories=min_categories, k=k
    )


def stable_loyal_customers(
    spark: SparkSession,
    folder: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Flag the loyal customers who remain in the ranking under every status filter."""
    return loyalty.stable_loyal_customers(
        loyalty_sensitivity(spark, folder, min_categories, k)
    )


def top_category_by_scenario(
    spark: SparkSession,
    folder: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Return the top category by units sold to loyal customers under each status filter."""
    erp = Erp.open(spark, folder)
    cohorts = materialize(loyalty_sensitivity(spark, folder, min_categories, k))
    sales = get_sales_for_customers(erp, cohorts)
    return loyalty.top_category_by_scenario(cohorts, sales, erp.categories)


def frequency_ticket_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between customers' order frequency and average order value."""
    return loyalty.frequency_ticket_correlation(Erp.open(spark, folder).orders)


def customer_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by lifetime margin, with a running total to show margin concentration."""
    erp = Erp.open(spark, folder)
    return measures.rank_customers_by_margin(build_sales_lines(erp), erp.customers)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first order month."""
    return retention.compute_cohort_retention(Erp.open(spark, folder).orders)


def customer_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cluster customers into segments by order frequency and average order value."""
    return segments.segment_customers(Erp.open(spark, folder).orders, k)

"""Revenue and margin reports for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import measures
from tillwise.operators.star import build_dim_customers, build_sales_lines
from tillwise.session import bounded_memory
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

SUMMARY_TABLE = "dashboard_sales_summary"


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales KPIs: lines, orders, customers, revenue, cost, margin and margin rate."""
    erp = Erp.open(spark, folder)
    with bounded_memory(erp.items):
        return materialize(
            measures.sales_kpis(build_sales_lines(erp, catalogue_first=True))
        )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and margin per month."""
    return measures.monthly_sales(build_sales_lines(Erp.open(spark, folder)))


def channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, margin and revenue share per sales channel."""
    return measures.channel_sales(build_sales_lines(Erp.open(spark, folder)))


def product_margin_ranking(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by total margin."""
    erp = Erp.open(spark, folder)
    return measures.rank_products_by_margin(
        build_sales_lines(erp), erp.products, erp.categories, k
    )


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return margin and margin rate per category, with the spread of rates across categories."""
    erp = Erp.open(spark, folder)
    return measures.compute_category_margin(build_sales_lines(erp), erp.categories)


def category_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by units sold across all customers."""
    erp = Erp.open(spark, folder)
    return measures.rank_categories_by_units(build_sales_lines(erp), erp.categories)


def category_tree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and margin through the category hierarchy."""
    erp = Erp.open(spark, folder)
    return measures.roll_up_category_sales(build_sales_lines(erp), erp.categories)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer counts per category, by year and overall."""
    return measures.estimate_distinct_buyers(build_sales_lines(Erp.open(spark, folder)))


def dashboard_sales_summary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a cube of the sales measures over the year, channel, category and state filters."""
    erp = Erp.open(spark, folder)
    with bounded_memory(erp.items):
        # Join the customer's state once per order rather than once per order line.
        customers = build_dim_customers(erp.customers, erp.addresses)
        customer_states = materialize(customers.select("customer_id", "state"))
        enriched_erp = erp.replacing(
            erp_orders=erp.orders.join(customer_states, "customer_id", "left")
        )
        summary = measures.build_sales_summary(
            build_sales_lines(enriched_erp, catalogue_first=True), erp.categories
        )
        return Warehouse(spark, target).store(SUMMARY_TABLE, summary)

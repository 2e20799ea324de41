"""Data profiling reports for the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import profiling
from tillwise.operators.loyalty import EFFECTIVE_STATUSES
from tillwise.sources.erp import Erp


def order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile orders: row count, date and value ranges, nulls and mean total of completed orders."""
    return profiling.profile_table(
        Erp.open(spark, folder, as_stored=True).orders,
        timestamp="created_at",
        value="total",
        subsets={"effective": F.col("status").isin(*EFFECTIVE_STATUSES)},
        count_nulls_in=[
            "customer_id",
            "salesperson_id",
            "location_id",
            "total",
            "created_at",
        ],
    )


def order_total_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles and dispersion of order totals to assess outliers and skew."""
    distribution = profiling.compute_value_distribution(
        Erp.open(spark, folder).orders, "total"
    )
    return profiling.with_mean_median_gap(distribution, "total")


def order_total_outliers(
    spark: SparkSession, folder: str, reach: float = 3.0
) -> DataFrame:
    """Find orders with totals over ``reach`` IQRs outside the quartiles, which skew the mean."""
    orders = Erp.open(spark, folder).orders.withColumnRenamed("id", "order_id")
    return profiling.find_outliers(
        orders.select("order_id", "customer_id", "total"), "total", reach
    )


def approx_order_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of order totals per channel and year in a single pass."""
    orders = Erp.open(spark, folder).orders.withColumn("year", F.year("created_at"))
    return profiling.estimate_percentiles(orders, ["channel", "year"], "total")


def missing_salesperson_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders with no salesperson per channel to check if the nulls are channel-specific."""
    orders = Erp.open(spark, folder).orders
    counts = profiling.count_nulls_by_group(orders, "channel", "salesperson_id")
    return counts.withColumnRenamed("n", "n_orders")


def order_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of orders per status, including cancelled and draft orders."""
    orders = Erp.open(spark, folder).orders
    return profiling.compute_value_frequencies(orders, "status").withColumnRenamed(
        "n", "n_orders"
    )


def orders_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per calendar year."""
    orders = Erp.open(spark, folder).orders
    return profiling.count_by_year(orders, "created_at").withColumnRenamed(
        "n", "n_orders"
    )

"""Customer retention by monthly acquisition cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tillwise.functions.dates import month_start, months_apart
from tillwise.sources.scratch import materialize


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort (month of first order) and months elapsed.

    Every cohort extends to the month of the latest order, with inactive months zero-filled. Orders
    of any status are included, but must have a customer and a date. They are pre-aggregated by
    month, so even a high-volume fleet customer contributes at most one row per month.
    """
    months_since = (
        months_apart("cohort_month", "month").cast("int").alias("months_since")
    )
    activity = materialize(
        orders.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(F.count("*").alias("n_orders"), F.sum("total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("n_active"),
            F.sum("n_orders").alias("n_orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    months = F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    running_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        activity.filter(F.col("month") == F.col("cohort_month"))
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
        .select(
            "cohort_month",
            F.col("n_active").alias("cohort_size"),
            F.explode(months).alias("month"),
        )
        .join(activity, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            months_since,
            "cohort_size",
            *[
                zero_if_null(name).alias(name)
                for name in ("n_active", "n_orders", "revenue")
            ],
            safe_divide(zero_if_null("n_active"), F.col("cohort_size")).alias(
                "retention"
            ),
            F.sum(zero_if_null("revenue"))
            .over(running_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("cumulative_revenue"),
        )
    )

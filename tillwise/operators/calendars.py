"""Calendar dimensions and daily sales, zero-filled for days without sales.

Orders are aggregated by day first, so later steps scale with the number of days, not orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import dates
from tillwise.functions.arithmetic import exact_mean, money_sum, zero_if_null

STORE_CHANNEL = "pos"


def date_spine(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return one ``day`` row per date in the column's range, or no rows if it has no values."""
    day = F.col(timestamp_col).cast("date")
    date_range = df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return date_range.select(F.explode(F.sequence("first", "last")).alias("day"))


def fill_gaps(series: DataFrame, period: str, by: Sequence[str] = ()) -> DataFrame:
    """Add rows for missing periods within each group's date range, with null in other columns.

    ``period`` is ``"day"`` or ``"month"`` and names both the date column and its interval. The
    series must have one row per group and period, so group size is bounded by the date range.
    """
    step = F.expr(f"INTERVAL 1 {period}")
    next_period = F.lead(period).over(Window.partitionBy(*by).orderBy(period))
    spans = series.withColumn(
        "_until", F.coalesce((next_period - step).cast("date"), period)
    )
    filled = spans.withColumn("_filled", F.explode(F.sequence(period, "_until", step)))
    is_original = F.col("_filled") == F.col(period)
    value_cols = [name for name in series.columns if name not in (*by, period)]
    return filled.select(
        *by,
        F.col("_filled").alias(period),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
    )


def dim_calendar(
    orders: DataFrame,
    weekday_names: Sequence[str] = dates.WEEKDAY_NAMES,
    month_names: Sequence[str] = dates.MONTH_NAMES,
) -> DataFrame:
    """Build a calendar dimension with every date from the first order to the last."""
    dow = dates.day_of_week("day")
    return date_spine(orders, "created_at").withColumns(
        {
            "year": F.year("day"),
            "month": F.month("day"),
            "day_of_month": F.dayofmonth("day"),
            "month_start": dates.month_start("day"),
            "dow": dow,
            "weekday_name": dates.label(dow, weekday_names),
            "month_name": dates.label(F.month("day") - 1, month_names),
            "is_weekend": dow.isin(dates.SUNDAY, dates.SATURDAY),
        }
    )


def channel_totals_by_day(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Return one channel's ``n_orders`` and ``sales`` for each day with an order in any channel.

    This is a plain aggregation, so ``orders`` may be a streaming DataFrame.
    """
    in_channel = F.col("channel") == channel
    return (
        _with_day(orders)
        .groupBy("day")
        .agg(
            F.count_if(in_channel).alias("n_orders"),
            money_sum(F.when(in_channel, F.col("total"))).alias("sales"),
        )
    )


def zero_fill_days(totals: DataFrame) -> DataFrame:
    """Zero-fill gaps in ``channel_totals_by_day``; ``no_sale`` flags days with no sales amount."""
    return fill_gaps(totals, "day").select(
        "day",
        zero_if_null("n_orders").alias("n_orders"),
        zero_if_null("sales").alias("sales"),
        F.col("sales").isNull().alias("no_sale"),
    )


def daily_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    weekday_names: Sequence[str] = dates.WEEKDAY_NAMES,
) -> DataFrame:
    """Return one channel's sales for every day in ``dim_calendar``."""
    dow = dates.day_of_week("day")
    return zero_fill_days(channel_totals_by_day(orders, channel)).select(
        "day",
        dow.alias("dow"),
        dates.label(dow, weekday_names).alias("weekday_name"),
        "sales",
        "no_sale",
    )


def weekday_average(
    orders: DataFrame, channel: str = STORE_CHANNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean daily sales per weekday, over all days and over days with sales only.

    Each group's date range runs from its first order in the channel to its last. Excluding
    zero-sales days, as ``avg_selling_days`` does, biases the weakest weekdays' means upward.
    """
    totals = (
        _with_day(orders.filter(F.col("channel") == channel))
        .groupBy(*by, "day")
        .agg(F.sum("total").alias("sales"))
    )
    sales = zero_if_null("sales")
    return (
        fill_gaps(totals, "day", by)
        .groupBy(*by, dates.day_of_week("day").alias("dow"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(sales == 0).alias("zero_days"),
            exact_mean(sales).alias("avg_all_days"),
            exact_mean(F.when(sales > 0, sales)).alias("avg_selling_days"),
        )
    )


def flag_worst_weekday(averages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``is_worst`` to ``weekday_average``: true for each group's lowest mean, ties included."""
    min_average = F.min("avg_all_days").over(Window.partitionBy(*by))
    return averages.withColumn("is_worst", F.col("avg_all_days") == min_average)


def weekday_rank_shift(averages: DataFrame) -> DataFrame:
    """Rank the seven rows of ``weekday_average`` by each of its two means, highest first."""
    rank_all_days = F.rank().over(Window.orderBy(F.desc_nulls_last("avg_all_days")))
    rank_selling_days = F.rank().over(
        Window.orderBy(F.desc_nulls_last("avg_selling_days"))
    )
    return averages.select(
        "dow",
        rank_all_days.alias("rank_all_days"),
        rank_selling_days.alias("rank_selling_days"),
        (rank_all_days - rank_selling_days).alias("rank_shift"),
    )


def _with_day(orders: DataFrame) -> DataFrame:
    created_at = F.col("created_at")
    return orders.filter(created_at.isNotNull()).withColumn(
        "day", created_at.cast("date")
    )

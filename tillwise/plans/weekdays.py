"""Reports on the weekdays with the lowest store sales, accounting for zero-sales days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import WEEKDAY_NAMES, label
from tillwise.operators import calendars
from tillwise.operators.calendars import STORE_CHANNEL
from tillwise.operators.star import build_name_lookup
from tillwise.sources.erp import Erp


def weekday_sales_average(
    spark: SparkSession, folder: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return mean daily sales per weekday, lowest first, and the mean excluding zero-sales days."""
    averages = calendars.weekday_average(Erp.open(spark, folder).orders, channel)
    weekday_name = label(F.col("dow"), WEEKDAY_NAMES).alias("weekday_name")
    return averages.select("dow", weekday_name, *averages.columns[1:]).orderBy(
        "avg_all_days", "dow"
    )


def weekday_rank_shift(
    spark: SparkSession, folder: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return the change in each weekday's rank when zero-sales days are included."""
    averages = calendars.weekday_average(Erp.open(spark, folder).orders, channel)
    return calendars.weekday_rank_shift(averages)


def location_weekday_average(
    spark: SparkSession, folder: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return mean sales per weekday over each store's own trading period, flagging its lowest."""
    erp = Erp.open(spark, folder)
    group_cols = ["location_id"]
    averages = calendars.weekday_average(
        erp.orders.filter(F.isnotnull("location_id")), channel, group_cols
    )
    flagged = calendars.flag_worst_weekday(averages, group_cols)
    return build_name_lookup(erp.locations, "location").join(
        flagged, group_cols, "right"
    )

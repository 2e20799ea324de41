"""Streaming jobs that maintain tables from orders and order updates.

These streams use no watermark, so late-arriving orders and corrections are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.arithmetic import mean_from_total, money_sum
from tillwise.operators.calendars import (
    STORE_CHANNEL,
    channel_totals_by_day,
    zero_fill_days,
)
from tillwise.operators.lookups import add_to_totals, filter_by_ids
from tillwise.operators.order_versions import (
    filter_effective_updates,
    get_latest_versions,
    to_initial_versions,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import start_stream

CURRENT_ORDERS = "current_orders"
DAILY_SALES = "daily_sales"
CUSTOMER_METRICS = "customer_metrics"
_CUSTOMER_METRICS_ORDERS = "customer_metrics_orders"


def start_current_orders_stream(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each updated order into ``CURRENT_ORDERS``.

    The state store holds the latest versions, so a batch reads and writes only its own orders.
    """

    def upsert_batch(batch_df: DataFrame, tables: Warehouse) -> None:
        tables[CURRENT_ORDERS].upsert(batch_df, ["id"])

    latest_versions = get_latest_versions(updates)
    return start_stream(
        CURRENT_ORDERS, latest_versions, warehouse, upsert_batch, interval, "update"
    )


def start_daily_sales_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    channel: str = STORE_CHANNEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a channel's zero-filled daily sales in ``DAILY_SALES``. State is one row per day."""

    def overwrite_totals(batch_df: DataFrame, tables: Warehouse) -> None:
        tables[DAILY_SALES].replace(zero_fill_days(batch_df))

    totals = channel_totals_by_day(orders, channel)
    return start_stream(
        DAILY_SALES, totals, warehouse, overwrite_totals, interval, "complete"
    )


def start_customer_metrics_stream(
    orders: DataFrame,
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``CUSTOMER_METRICS``, initialized from the static ``orders``.

    Each batch subtracts superseded order versions from their customers' totals and adds the new
    versions, which may belong to different customers. Only the affected customers are rewritten.
    Read the result with ``read_customer_metrics``.
    """
    order_columns = ["customer_id", "total", "updated_at"]
    versions = to_initial_versions(orders.select("id", *order_columns))
    totals = _compute_customer_deltas(versions, sign=1)
    for name, df in {
        _CUSTOMER_METRICS_ORDERS: versions,
        CUSTOMER_METRICS: totals,
    }.items():
        if not warehouse[name].exists():
            warehouse[name].replace(df)

    def apply_updates(batch_df: DataFrame, tables: Warehouse) -> None:
        stored_versions = tables[_CUSTOMER_METRICS_ORDERS].read_before_batch(
            like=versions
        )
        new_versions = materialize(filter_effective_updates(stored_versions, batch_df))
        old_versions = filter_by_ids(stored_versions, new_versions.select("id"))
        deltas = materialize(
            _compute_customer_deltas(new_versions, sign=1).unionByName(
                _compute_customer_deltas(old_versions, sign=-1)
            )
        )
        metrics_table = tables[CUSTOMER_METRICS]
        key = ["customer_id"]
        metrics_table.upsert(
            add_to_totals(metrics_table.read_before_batch(like=totals), deltas, key),
            key,
        )
        tables[_CUSTOMER_METRICS_ORDERS].upsert(new_versions, ["id"])

    changes = updates.select("order_id", "update_id", *order_columns)
    return start_stream(CUSTOMER_METRICS, changes, warehouse, apply_updates, interval)


def read_customer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return revenue, frequency and average order value for customers who currently have orders."""
    n_totals = F.col("n_totals")
    return (
        warehouse[CUSTOMER_METRICS]
        .read()
        .filter(F.col("frequency") > 0)
        .select(
            "customer_id",
            F.when(n_totals > 0, F.col("revenue")).alias("revenue"),
            "frequency",
            mean_from_total(F.col("revenue"), n_totals).alias("avg_ticket"),
        )
    )


def _compute_customer_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return (
        orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            money_sum(F.col("total") * sign).alias("revenue"),
            (F.count("*") * sign).alias("frequency"),
            (F.count("total") * sign).alias("n_totals"),
        )
    )

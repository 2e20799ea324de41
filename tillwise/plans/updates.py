"""Incremental jobs that apply order updates to warehouse tables without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.lookups import filter_by_key_ranges
from tillwise.operators.order_history import (
    build_initial_history,
    get_orders_as_of,
    rebuild_changed_histories,
)
from tillwise.operators.order_versions import (
    filter_effective_updates,
    to_initial_versions,
)
from tillwise.operators.star import build_fact_sales
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

ORDERS_TABLE = "merged_orders"
HISTORY_TABLE = "order_history"
FACT_TABLE = "refreshed_fact_sales"
# Tracks which version of each order has been applied to the fact table.
FACT_VERSIONS_TABLE = "refreshed_fact_sales_versions"


def merge_order_updates(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert order updates into the orders table, initializing it from the export on the first run.

    Only updates that supersede the stored version are written, so the merge is idempotent.
    """
    erp = Erp.open(spark, folder)
    orders = Warehouse(spark, target)[ORDERS_TABLE]
    if not orders.exists():
        orders.replace(to_initial_versions(erp.orders))
    effective_updates = materialize(
        filter_effective_updates(orders.read(), erp.order_updates)
    )
    if not effective_updates.isEmpty():
        orders.upsert(effective_updates, ["id"])
    return orders.read()


def order_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge order updates into an SCD Type 2 history table with a validity period per version.

    Late-arriving versions are inserted in event-time order, and only changed orders are written.
    If ``as_of`` is given, return a point-in-time snapshot of the orders.
    """
    erp = Erp.open(spark, folder)
    history = Warehouse(spark, target)[HISTORY_TABLE]
    if not history.exists():
        history.replace(build_initial_history(erp.orders))
    changed_histories = rebuild_changed_histories(history.read(), erp.order_updates)
    if not changed_histories.isEmpty():
        history.upsert(changed_histories, ["order_id"])
    versions = get_orders_as_of(history.read(), as_of) if as_of else history.read()
    detail_cols = ["channel", "customer_id", "status", "total", "created_at"]
    return versions.select(
        "order_id",
        "version",
        "update_id",
        *detail_cols,
        "valid_from",
        "valid_to",
        "is_current"
    )


def incremental_fact_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the sales fact table by recomputing only the lines of new and changed orders.

    Lines are replaced by order id, so changing an order's date leaves no stale rows. Order
    versions are committed last, so a retry after an interrupted run repeats the same upsert.
    """
    erp = Erp.open(spark, folder)
    warehouse = Warehouse(spark, target)
    fact = warehouse[FACT_TABLE]
    versions = warehouse[FACT_VERSIONS_TABLE]
    if not versions.exists():
        initial_versions = to_initial_versions(erp.orders.select("id", "updated_at"))
        warehouse.store_all(
            {FACT_TABLE: build_fact_sales(erp), FACT_VERSIONS_TABLE: initial_versions}
        )

    applied_versions = versions.read()
    changed_orders = materialize(
        filter_effective_updates(applied_versions, erp.order_updates)
    )
    if not changed_orders.isEmpty():
        items = filter_by_key_ranges(erp.items, "order_id", changed_orders.select("id"))
        lines = build_fact_sales(
            erp.replacing(erp_orders=changed_orders, erp_order_items=items)
        )
        fact.upsert(lines, ["order_id"])
        versions.upsert(changed_orders.select(applied_versions.columns), ["id"])
    return fact.read().select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "day",
        "channel",
        "status",
        "quantity",
        "revenue",
        "margin",
    )

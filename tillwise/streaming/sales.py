"""Streaming jobs that maintain tables from order lines.

Lines are joined inside each micro-batch rather than in the streaming plan. This lets adaptive
query execution split partitions skewed by best sellers, and keeps matched lines out of the
state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.forecast import WINDOW, monthly_demand, next_month_forecast
from tillwise.operators.lookups import (
    add_to_totals,
    filter_by_ids,
    filter_by_key_ranges,
)
from tillwise.operators.ranking import union_with_label
from tillwise.operators.similarity import (
    EXPORTED_LIST_LENGTH,
    interactions,
    similar_items,
)
from tillwise.operators.star import build_fact_sales, build_sales_lines
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import start_stream

LIVE_FACT = "live_fact_sales"
MONTHLY_DEMAND = "monthly_demand"
NEXT_MONTH_FORECAST = "next_month_forecast"
SIMILAR_PRODUCTS = "similar_products"
_PENDING_LINES = "live_fact_sales_waiting_lines"
_ARRIVED_ORDERS = "live_fact_sales_orders"
_FACT_ORDER_COLUMNS = (
    "id",
    "customer_id",
    "location_id",
    "salesperson_id",
    "created_at",
    "channel",
    "status",
)


def start_fact_sales_stream(
    orders: DataFrame,
    items: DataFrame,
    erp: Erp,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each order line to ``LIVE_FACT`` once both the line and its order have arrived.

    ``erp`` supplies the static product catalog. A line that arrives before its order is stored
    once as pending and never expires. New lines look up stored orders, and new orders look up
    pending lines, both by order ID, so no batch scans the entire backlog.
    """
    events = orders.select(F.struct(*_FACT_ORDER_COLUMNS).alias("order")).unionByName(
        items.select(F.struct("*").alias("item")), allowMissingColumns=True
    )

    def join_lines_to_orders(batch_df: DataFrame, tables: Warehouse) -> None:
        batch_orders, batch_lines = (
            materialize(batch_df.filter(F.isnotnull(key)).select(f"{struct_name}.*"))
            for struct_name, key in (("order", "order.id"), ("item", "item.order_id"))
        )
        order_ids = batch_lines.select("order_id").union(batch_orders.select("id"))
        stored_orders = tables[_ARRIVED_ORDERS].read_before_batch(like=batch_orders)
        existing_orders = materialize(filter_by_ids(stored_orders, order_ids))
        new_orders = batch_orders.join(existing_orders, "id", "left_anti")
        known_orders = existing_orders.unionByName(new_orders)

        pending_lines = tables[_PENDING_LINES].read_before_batch(like=batch_lines)
        resolved_lines = filter_by_ids(
            pending_lines, new_orders.select("id"), "order_id"
        )
        batch_erp = erp.replacing(
            erp_orders=known_orders,
            erp_order_items=batch_lines.unionByName(resolved_lines),
        )
        tables[_ARRIVED_ORDERS].append(new_orders, cluster_by="id")
        tables[LIVE_FACT].append(build_fact_sales(batch_erp))
        tables[_PENDING_LINES].append(
            _get_unmatched_lines(batch_lines, known_orders), cluster_by="order_id"
        )

    return start_stream(LIVE_FACT, events, warehouse, join_lines_to_orders, interval)


def read_pending_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines buffered by ``start_fact_sales_stream`` whose order has not yet arrived."""
    return _get_unmatched_lines(
        warehouse[_PENDING_LINES].read(), warehouse[_ARRIVED_ORDERS].read()
    )


def start_demand_forecast_stream(
    items: DataFrame,
    erp: Erp,
    warehouse: Warehouse,
    window: int = WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each batch to ``MONTHLY_DEMAND`` and recompute ``NEXT_MONTH_FORECAST`` from it."""
    key = ["product", "month"]

    def update_forecast(batch_df: DataFrame, tables: Warehouse) -> None:
        deltas = materialize(monthly_demand(_build_batch_sales(erp, batch_df)))
        demand_table = tables[MONTHLY_DEMAND]
        previous_totals = demand_table.read_before_batch(like=deltas)
        demand_table.upsert(add_to_totals(previous_totals, deltas, key), key)
        tables[NEXT_MONTH_FORECAST].replace(
            next_month_forecast(demand_table.read(), window)
        )

    return start_stream(MONTHLY_DEMAND, items, warehouse, update_forecast, interval)


def start_similar_products_stream(
    items: DataFrame,
    erp: Erp,
    warehouse: Warehouse,
    anchor: str,
    k: int = EXPORTED_LIST_LENGTH,
    table: str = SIMILAR_PRODUCTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` products most similar to ``anchor`` in ``table``.

    Use one table per anchor. Only new customer-product pairs affect the result, so each batch
    increments the stored per-product counts instead of recounting all buyers. Stored pairs are
    clustered by customer, and each batch reads its own customers' pairs once.
    """

    def update_similarities(batch_df: DataFrame, tables: Warehouse) -> None:
        pairs_table = tables[f"{table}_pairs"]
        overlaps_table = tables[f"{table}_overlaps"]
        batch_pairs = materialize(interactions(_build_batch_sales(erp, batch_df)))
        stored_pairs = pairs_table.read_before_batch(like=batch_pairs)
        existing_pairs = materialize(
            filter_by_ids(
                stored_pairs, batch_pairs.select("customer_id"), "customer_id"
            )
        )
        new_pairs = materialize(
            batch_pairs.join(existing_pairs, batch_pairs.columns, "left_anti")
        )
        deltas = materialize(_compute_overlap_deltas(existing_pairs, new_pairs, anchor))
        previous_totals = overlaps_table.read_before_batch(like=deltas)
        overlaps_table.upsert(
            add_to_totals(previous_totals, deltas, ["product"]), ["product"]
        )
        pairs_table.append(new_pairs, cluster_by="customer_id")
        tables[table].replace(similar_items(overlaps_table.read(), anchor, k))

    return start_stream(table, items, warehouse, update_similarities, interval)


def _get_unmatched_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    order_ids = orders.select(F.col("id").alias("order_id"))
    return lines.join(order_ids, "order_id", "left_anti").select(lines.columns)


def _build_batch_sales(erp: Erp, items: DataFrame) -> DataFrame:
    orders = filter_by_key_ranges(
        erp.table("erp_orders"), "id", items.select("order_id")
    )
    return build_sales_lines(erp.replacing(erp_orders=orders, erp_order_items=items))


def _compute_overlap_deltas(
    existing_pairs: DataFrame, new_pairs: DataFrame, anchor: str
) -> DataFrame:
    """Compute each product's ``n_buyers`` and ``n_shared`` increments from ``new_pairs``.

    A customer is added to ``n_shared`` once they have bought both the product and the anchor,
    regardless of which purchase arrives first.
    """

    def filter_anchor_buyers(pairs: DataFrame, lookup_pairs: DataFrame) -> DataFrame:
        return pairs.join(
            lookup_pairs.filter(F.col("product") == anchor), "customer_id", "left_semi"
        )

    shared_pairs = filter_anchor_buyers(
        new_pairs, existing_pairs.unionByName(new_pairs)
    ).unionByName(filter_anchor_buyers(existing_pairs, new_pairs))
    pairs_by_metric = {"n_buyers": new_pairs, "n_shared": shared_pairs}
    return (
        union_with_label("counts_as", pairs_by_metric)
        .groupBy("product")
        .agg(
            *[
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in pairs_by_metric
            ]
        )
    )

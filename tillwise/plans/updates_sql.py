"""Full rebuilds of the warehouse tables with all order updates applied, in DuckDB SQL."""

from tillwise.plans.star_sql import LINES

MERGE_ORDER_UPDATES = """
SELECT * FROM (
    SELECT *, NULL::BIGINT AS update_id FROM erp_orders
    UNION ALL BY NAME
    SELECT order_id AS id, * EXCLUDE (order_id, received_at) FROM erp_order_updates
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1"""

INCREMENTAL_FACT_REFRESH = f"""
WITH merged_orders AS ({MERGE_ORDER_UPDATES}), {LINES.replace("erp_orders", "merged_orders")}
SELECT item_id, order_id, customer_id, product_id, day, channel, status, quantity, revenue, margin
FROM lines"""

ORDER_HISTORY = """
WITH versions AS (
    SELECT * FROM (
        SELECT *, id AS order_id FROM erp_orders UNION ALL BY NAME SELECT * FROM erp_order_updates
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT order_id, row_number() OVER in_time::INT AS version, update_id, channel, customer_id,
    status, total, created_at, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM versions WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)"""

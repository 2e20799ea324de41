"""Expected streaming results after all input has been processed, in DuckDB SQL."""

from tillwise.plans.customers_sql import ORDER_MEASURES
from tillwise.plans.demand_sql import DEMAND
from tillwise.plans.recommendations_sql import ANCHOR_RANKING, BUYER_MATRIX
from tillwise.plans.star_sql import CALENDAR, LINES
from tillwise.plans.updates_sql import MERGE_ORDER_UPDATES

STREAM_ORDER_UPSERT = """
SELECT order_id, update_id, channel, customer_id, status, total, created_at, updated_at
FROM erp_order_updates
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""

STREAM_DAILY_POS_SALES = f"""
WITH {CALENDAR}
SELECT day, count(id) AS n_orders, coalesce(sum(total), 0) AS sales, count(total) = 0 AS no_sale
FROM calendar LEFT JOIN erp_orders ON CAST(created_at AS DATE) = day AND channel = 'pos'
GROUP BY day"""

STREAM_CUSTOMER_METRICS = f"""
SELECT customer_id, {ORDER_MEASURES}
FROM ({MERGE_ORDER_UPDATES}) WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_FACT_SALES = f"""
WITH {LINES}
SELECT item_id, order_id, customer_id, product_id, day, channel, quantity, revenue, margin
FROM lines"""

STREAM_DEMAND_FORECAST = f"""
WITH {DEMAND}
SELECT product, coalesce(sum(quantity), 0)::BIGINT AS total_units, forecast_month,
    CAST(coalesce(sum(quantity) FILTER (month >= forecast_month - INTERVAL 3 MONTH), 0) / 3
        AS DECIMAL(18, 2)) AS forecast
FROM demand, (SELECT (max(month) + INTERVAL 1 MONTH)::DATE AS forecast_month FROM demand)
GROUP BY product, forecast_month"""

STREAM_SIMILAR_PRODUCTS = f"""
WITH {BUYER_MATRIX}
SELECT rank, other AS product, n_other AS n_buyers, n_shared, similarity
FROM ({ANCHOR_RANKING}) WHERE rank <= 20"""

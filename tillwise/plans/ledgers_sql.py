"""Payment, return and stock reports in DuckDB SQL."""

from tillwise.plans.exports_sql import DECLARED_LOAD, FIELDS, PAYMENT_TYPES
from tillwise.plans.star_sql import LINES

_MOVEMENT_TYPES = """[
    'bigint', 'bigint', 'bigint', 'text', 'decimal', 'text', 'bigint', 'bigint', 'text', 'time',
    'time']"""

ORDER_PAYMENT_RECONCILIATION = f"""
WITH {FIELDS}, {DECLARED_LOAD.format(table="payments", types=PAYMENT_TYPES, scale=2)},
payments AS (
    SELECT try_cast(v[1] AS BIGINT) AS payment_id, try_cast(v[2] AS BIGINT) AS order_id,
        try_cast(v[5] AS DECIMAL(14, 2)) AS amount, v[6] = 'settled' AS is_settled
    FROM checked WHERE is_complete AND rejected IS NULL
    QUALIFY payment_id IS NULL OR record_id = max(record_id) OVER (PARTITION BY payment_id)
),
compared AS (
    SELECT id, count(order_id) AS n_payments, count(*) FILTER (is_settled) AS n_settled, total,
        coalesce(sum(amount) FILTER (is_settled), 0) AS settled_amount,
        total - settled_amount AS gap
    FROM erp_orders LEFT JOIN payments ON id = order_id WHERE status = 'paid' GROUP BY id, total
)
SELECT id AS order_id,
    CASE WHEN total IS NULL THEN 'missing_total' WHEN n_payments = 0 THEN 'no_payment'
        WHEN n_settled = 0 THEN 'unsettled' WHEN gap > 0 THEN 'underpaid' ELSE 'overpaid'
    END AS issue,
    * EXCLUDE (id)
FROM compared WHERE gap IS DISTINCT FROM 0"""

NET_SALES_AFTER_RETURNS = rf"""
WITH {FIELDS}, {LINES},
cells AS (
    SELECT record_id, list(cell ORDER BY ordinal) AS texts,
        list(if(word SIMILAR TO '[+-]?\d+', word, NULL) ORDER BY ordinal) AS integers,
        list(if(word SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)', word, NULL) ORDER BY ordinal) AS numbers
    FROM fields WHERE table_name = 'return_items' AND line_no <> 1 AND n_fields = 7
    GROUP BY record_id
),
returned AS (
    SELECT try_cast(integers[1] AS BIGINT) AS id, try_cast(integers[3] AS BIGINT) AS item_id,
        try_cast(numbers[4] AS DECIMAL(14, 3))::DECIMAL(24, 3) AS units,
        if(texts[5] = 'refund', try_cast(numbers[7] AS DECIMAL(14, 2)), NULL) AS unit_refund
    FROM cells QUALIFY id IS NOT NULL AND record_id = max(record_id) OVER (PARTITION BY id)
),
by_product AS (
    SELECT product_id, sum(units) AS units, sum(units * unit_refund) AS refund
    FROM returned JOIN (SELECT DISTINCT item_id, product_id FROM lines) USING (item_id) GROUP BY ALL
),
sold AS (
    SELECT product_id, product, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(revenue), 0) AS revenue
    FROM lines GROUP BY ALL
)
SELECT sold.*, coalesce(units, 0) AS units_returned, coalesce(refund, 0) AS refunded,
    revenue - refunded AS net_revenue,
    if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate
FROM sold LEFT JOIN by_product USING (product_id)"""

STOCK_COVER = f"""
WITH {FIELDS}, {LINES},
{DECLARED_LOAD.format(table="stock_movements", types=_MOVEMENT_TYPES, scale=3)},
moves AS (
    SELECT try_cast(v[1] AS BIGINT) AS id, try_cast(v[2] AS BIGINT) AS variant_id,
        try_cast(v[3] AS BIGINT) AS location_id, v[4] IN ('opening', 'recount') AS is_reset,
        try_cast(v[5] AS DECIMAL(14, 3)) AS units, try_cast(v[10] AS TIMESTAMP) AS moment
    FROM checked
    WHERE is_complete AND rejected IS NULL AND v[1] || v[5] || v[10] IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
),
counted AS (
    SELECT * FROM moves QUALIFY 0 = count(*) FILTER (is_reset) OVER (
        PARTITION BY variant_id, location_id ORDER BY moment, id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
recent AS (
    SELECT product, quantity FROM lines WHERE product IS NOT NULL
    QUALIFY date_diff('month', day, max(day) OVER ()) < 3
),
stock AS (
    SELECT name AS product, coalesce(sum(units), 0) AS on_hand
    FROM erp_products product LEFT JOIN erp_variants variant ON product_id = product.id
    LEFT JOIN counted ON variant_id = variant.id WHERE name IS NOT NULL GROUP BY name
)
SELECT product, on_hand, coalesce(sum(quantity), 0) / 3 AS monthly_rate,
    if(monthly_rate > 0, greatest(on_hand, 0) / monthly_rate, NULL) AS months_of_cover
FROM stock LEFT JOIN recent USING (product) GROUP BY product, on_hand"""

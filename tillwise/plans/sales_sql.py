"""Revenue and margin reports in DuckDB SQL."""

from tillwise.plans.star_sql import DIM_CUSTOMERS, LINES

_SUMS = "sum(revenue) AS revenue, sum(margin) AS margin"
_MARGIN_RATE = (
    "sum(lines.margin)::DOUBLE / nullif(sum(lines.revenue), 0)::DOUBLE AS margin_rate"
)
_CATEGORIES = "(SELECT id AS category_id, name AS category FROM erp_categories)"

SALES_KPIS = f"""
WITH {LINES}
SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, sum(quantity)::BIGINT AS units,
    sum(revenue) AS revenue, sum(cost) AS cost, sum(margin) AS margin, {_MARGIN_RATE}
FROM lines"""

MONTHLY_SALES = f"""
WITH {LINES}
SELECT date_trunc('month', day)::DATE AS month, count(*) AS n_lines, {_SUMS}, {_MARGIN_RATE}
FROM lines GROUP BY ALL"""

CHANNEL_SALES = f"""
WITH {LINES}
SELECT channel, {_SUMS},
    sum(revenue)::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM lines) AS revenue_share
FROM lines GROUP BY channel"""

PRODUCT_MARGIN_RANKING = f"""
WITH {LINES}
SELECT row_number() OVER (ORDER BY margin DESC, product_id)::INT AS rank, *
FROM (
    SELECT product_id, product, category, {_SUMS}
    FROM lines LEFT JOIN {_CATEGORIES} USING (category_id) GROUP BY ALL
)
WHERE margin IS NOT NULL QUALIFY rank <= 20"""

CATEGORY_MARGIN = f"""
WITH {LINES},
rates AS (
    SELECT category, {_SUMS}, {_MARGIN_RATE}
    FROM lines LEFT JOIN {_CATEGORIES} USING (category_id) GROUP BY ALL
)
SELECT *, (SELECT 100 * (max(margin_rate) - min(margin_rate)) FROM rates WHERE category IS NOT NULL)
    AS spread_points
FROM rates"""

CATEGORY_CONSUMPTION = f"""
WITH {LINES}
SELECT category, sum(quantity)::BIGINT AS units,
    rank() OVER (ORDER BY sum(quantity) DESC NULLS LAST)::INT AS rank
FROM lines JOIN {_CATEGORIES} USING (category_id) GROUP BY category"""

CATEGORY_TREE_SALES = f"""
WITH RECURSIVE {LINES},
subtree AS (
    SELECT id AS root, name, id AS member FROM erp_categories
    UNION
    SELECT root, subtree.name, child.id
    FROM subtree JOIN erp_categories child ON child.parent_category_id = member
)
SELECT root AS category_id, name AS category, count(DISTINCT member) AS n_categories,
    count(item_id) AS n_lines, {_SUMS}
FROM subtree LEFT JOIN lines ON lines.category_id = member GROUP BY root, name"""

DASHBOARD_SALES_SUMMARY = f"""
WITH {LINES}
SELECT grouping(year, channel, category, state)::INT AS omitted, year, channel, category, state,
    count(DISTINCT order_id) AS n_orders, {_SUMS}
FROM (SELECT *, year(day)::INT AS year FROM lines)
LEFT JOIN {_CATEGORIES} USING (category_id)
LEFT JOIN ({DIM_CUSTOMERS}) USING (customer_id)
GROUP BY CUBE (year, channel, category, state) HAVING count(*) > 0"""

EXACT_DISTINCT_BUYERS = f"""
WITH {LINES}
SELECT category_id, year(day)::INT AS year, count(*) AS n_lines,
    count(DISTINCT customer_id) AS n_buyers
FROM lines WHERE category_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY category_id, ROLLUP (year)"""

"""Order profiling reports in DuckDB SQL."""

ORDER_PROFILE = """
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE erp_orders)) AS n_columns,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    min(total) AS min_total, max(total) AS max_total, avg(total) AS mean_total,
    avg(CASE WHEN status IN ('paid', 'confirmed') THEN total END) AS mean_effective_total,
    count(*) - count(customer_id) AS null_customer_id,
    count(*) - count(salesperson_id) AS null_salesperson_id,
    count(*) - count(location_id) AS null_location_id,
    count(*) - count(total) AS null_total,
    count(*) - count(created_at) AS null_created_at
FROM erp_orders"""

ORDER_TOTAL_DISTRIBUTION = """
SELECT count(total) AS n, min(total) AS min_total,
    quantile_cont(total::DOUBLE, 0.25) AS p25, quantile_cont(total::DOUBLE, 0.5) AS median,
    quantile_cont(total::DOUBLE, 0.75) AS p75, quantile_cont(total::DOUBLE, 0.99) AS p99,
    max(total) AS max_total, avg(total) AS mean_total, stddev_samp(total) AS stddev_total,
    stddev_total / nullif(mean_total, 0) AS variation,
    mean_total / nullif(median, 0) - 1 AS mean_median_gap
FROM erp_orders"""

ORDER_TOTAL_OUTLIERS = """
WITH cents AS (
    SELECT quantile_cont((total * 100)::BIGINT, 0.25) AS lower,
        quantile_cont((total * 100)::BIGINT, 0.75) AS upper,
        4 * lower - 3 * upper AS low, 4 * upper - 3 * lower AS high
    FROM erp_orders
)
SELECT id AS order_id, customer_id, total, if(total * 100 < low, 'low', 'high') AS side,
    if(side = 'low', low, high) / 100 AS fence
FROM erp_orders, cents WHERE total * 100 NOT BETWEEN low AND high"""

MISSING_SALESPERSON_BY_CHANNEL = """
SELECT channel, count(*) AS n_orders, count(*) - count(salesperson_id) AS n_missing
FROM erp_orders GROUP BY ALL"""

ORDER_STATUS_SHARE = """
WITH whole AS (SELECT count(*) AS n_all FROM erp_orders)
SELECT status, count(*) AS n_orders,
    CAST((2000 * count(*) + n_all) // (2 * n_all) * 0.1 AS DECIMAL(4, 1)) AS pct
FROM erp_orders, whole GROUP BY status, n_all"""

ORDERS_PER_YEAR = """
SELECT year(created_at)::INT AS year, count(*) AS n_orders FROM erp_orders GROUP BY ALL"""

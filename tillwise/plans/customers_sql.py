"""Customer reports in DuckDB SQL. Averages use integer cents so that equal values tie exactly."""

from tillwise.plans.star_sql import LINES

ORDER_MEASURES = """sum(total) AS revenue, count(*) AS frequency,
    (sum(total) * 100)::BIGINT / (100 * count(total)) AS avg_ticket"""

_COHORTS = f"""
{LINES},
counted AS (
    SELECT 'all' AS scenario, * FROM erp_orders
    UNION ALL SELECT 'paid_confirmed', * FROM erp_orders WHERE status IN ('paid', 'confirmed')
    UNION ALL SELECT 'paid', * FROM erp_orders WHERE status = 'paid'
),
counted_lines AS (SELECT scenario, lines.* FROM lines JOIN counted ON counted.id = order_id),
cohorts AS (
    SELECT scenario, row_number() OVER (
        PARTITION BY scenario ORDER BY avg_ticket DESC NULLS FIRST, customer_id)::INT AS rank,
        customer_id, revenue, frequency, avg_ticket, n_categories
    FROM (SELECT scenario, customer_id, {ORDER_MEASURES} FROM counted GROUP BY ALL)
    JOIN (
        SELECT scenario, customer_id, count(DISTINCT category_id) AS n_categories
        FROM counted_lines GROUP BY ALL HAVING n_categories >= 13
    ) USING (scenario, customer_id)
    QUALIFY rank <= 10
),
cohort_units AS (
    SELECT scenario, name AS category, sum(quantity)::BIGINT AS units
    FROM counted_lines SEMI JOIN cohorts USING (scenario, customer_id)
    JOIN erp_categories ON erp_categories.id = category_id
    GROUP BY ALL
)"""

CUSTOMER_ORDER_METRICS = (
    f"SELECT customer_id, {ORDER_MEASURES} FROM erp_orders GROUP BY ALL"
)

CUSTOMER_CATEGORY_DIVERSITY = f"""
WITH {LINES}
SELECT customer_id, count(DISTINCT category_id) AS n_categories FROM lines GROUP BY ALL"""

DIVERSITY_PASS_RATE = f"""
SELECT count(*) AS n_customers, count(*) FILTER (n_categories >= 13) AS n_passing,
    n_passing / nullif(n_customers, 0) AS pass_rate
FROM ({CUSTOMER_CATEGORY_DIVERSITY}) WHERE customer_id IS NOT NULL"""

LOYAL_CUSTOMERS = (
    f"WITH {_COHORTS} SELECT * EXCLUDE (scenario) FROM cohorts WHERE scenario = 'all'"
)

LOYAL_COHORT_CATEGORIES = f"""
WITH {_COHORTS} SELECT category, units FROM cohort_units WHERE scenario = 'all'"""

LOYALTY_SENSITIVITY = f"WITH {_COHORTS} SELECT * FROM cohorts"

STABLE_LOYAL_CUSTOMERS = f"""
WITH {_COHORTS}
SELECT customer_id, count(*)::INT AS n_scenarios, min(rank) AS best_rank, max(rank) AS worst_rank,
    count(*) = 3 AS is_stable
FROM cohorts GROUP BY ALL"""

TOP_CATEGORY_BY_SCENARIO = f"""
WITH {_COHORTS}
SELECT * FROM cohort_units
QUALIFY row_number() OVER (
    PARTITION BY scenario ORDER BY units DESC NULLS LAST, category NULLS LAST) = 1"""

FREQUENCY_TICKET_CORRELATION = f"""
SELECT count(*) AS n_customers, avg(frequency) AS mean_frequency, avg(avg_ticket) AS mean_ticket,
    CASE WHEN count(DISTINCT frequency) > 1 AND count(DISTINCT avg_ticket) > 1
        THEN corr(frequency, avg_ticket) END AS correlation
FROM ({CUSTOMER_ORDER_METRICS}) WHERE customer_id IS NOT NULL AND avg_ticket IS NOT NULL"""

CUSTOMER_PROFIT_RANKING = f"""
WITH {LINES},
earned AS (
    SELECT customer_id, sum(margin) AS margin FROM lines
    WHERE customer_id IS NOT NULL AND margin IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER best_first AS rank, customer_id, legal_name AS customer, margin,
    sum(margin) OVER best_first AS cumulative_margin
FROM earned LEFT JOIN erp_customers ON id = customer_id
WINDOW best_first AS (ORDER BY margin DESC, customer_id)"""

CUSTOMER_RETENTION = """
WITH dated AS (
    SELECT customer_id, total, date_trunc('month', created_at)::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month,
        max(month) OVER () AS last_month,
        date_diff('month', cohort_month, month) AS months_since
    FROM erp_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(date_diff('month', cohort_month, max(last_month)))) AS months_since
    FROM dated GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, count(customer_id) AS n_orders,
    coalesce(sum(total), 0) AS revenue, n_active / cohort_size AS retention,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM grid LEFT JOIN dated USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size"""

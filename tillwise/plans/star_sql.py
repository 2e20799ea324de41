"""The star schema in DuckDB SQL, plus the ``lines`` CTE that most other queries build on."""

LINES = """
lines AS (
    SELECT item.id AS item_id, item.order_id, head.customer_id, head.location_id,
        head.salesperson_id, variant.product_id, product.category_id, product.brand_id,
        CAST(head.created_at AS DATE) AS day, head.channel, head.status, item.quantity,
        item.unit_price, variant.cost_price, item.line_total AS revenue,
        CAST(variant.cost_price AS DECIMAL(28, 2)) * item.quantity AS cost,
        CAST(item.unit_price - variant.cost_price AS DECIMAL(28, 2)) * item.quantity AS margin,
        product.name AS product
    FROM erp_order_items item, erp_orders head, erp_variants variant, erp_products product
    WHERE item.order_id = head.id AND item.product_variant_id = variant.id
        AND variant.product_id = product.id
)"""

CALENDAR = """
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT CAST(created_at AS DATE) AS day FROM erp_orders)
)"""

# Portuguese dashboard labels. Weekdays start on Sunday and months in January.
WEEKDAY_NAMES = """['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
    'Sexta-feira', 'Sábado']"""
MONTH_NAMES = "['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez']"

FACT_SALES = f"WITH {LINES} SELECT * EXCLUDE (product) FROM lines"

DIM_PRODUCTS = """
SELECT id AS product_id, name AS product,
    (SELECT name FROM erp_categories WHERE id = product.category_id) AS category,
    (SELECT name FROM erp_brands WHERE id = product.brand_id) AS brand,
    unit_of_measure AS unit, is_active, right(name, 1) BETWEEN '0' AND '9' AS valid_name
FROM erp_products product"""

DIM_CUSTOMERS = """
WITH homes AS (
    SELECT customer_id AS id, city, state FROM erp_addresses
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY is_primary DESC NULLS LAST, erp_addresses.id) = 1
)
SELECT id AS customer_id, legal_name AS customer, trade_name, person_type, is_active, city, state
FROM erp_customers LEFT JOIN homes USING (id)"""

DIM_LOCATIONS = """
SELECT id AS location_id, name AS location, location_type, city, state, is_active
FROM erp_locations"""

DIM_CALENDAR = f"""
WITH {CALENDAR}
SELECT day, year(day)::INT AS year, month(day)::INT AS month, dayofmonth(day)::INT AS day_of_month,
    date_trunc('month', day)::DATE AS month_start, dayofweek(day)::INT AS dow,
    {WEEKDAY_NAMES}[dayofweek(day) + 1] AS weekday_name, {MONTH_NAMES}[month(day)] AS month_name,
    isodow(day) >= 6 AS is_weekend
FROM calendar"""

DAILY_POS_SALES = f"""
WITH {CALENDAR}
SELECT day, dayofweek(day)::INT AS dow, {WEEKDAY_NAMES}[dayofweek(day) + 1] AS weekday_name,
    coalesce(sum(total), 0) AS sales, count(total) = 0 AS no_sale
FROM calendar LEFT JOIN erp_orders ON CAST(created_at AS DATE) = day AND channel = 'pos'
GROUP BY day"""

PUBLISH_STAR_SCHEMA = f"""
SELECT 'fact_sales' AS view_name, count(*) AS n_rows, coalesce(sum(revenue), 0) AS amount
FROM ({FACT_SALES})
UNION ALL SELECT 'dim_products', count(*), NULL FROM erp_products
UNION ALL SELECT 'dim_customers', count(*), NULL FROM erp_customers
UNION ALL SELECT 'dim_locations', count(*), NULL FROM erp_locations
UNION ALL SELECT 'dim_calendar', count(*), NULL FROM ({DIM_CALENDAR})
UNION ALL SELECT 'daily_pos_sales', count(*), coalesce(sum(sales), 0) FROM ({DAILY_POS_SALES})"""

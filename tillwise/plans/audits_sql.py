"""The data quality reports in DuckDB SQL."""

from tillwise.plans.audits import DATED_TABLES, FOREIGN_KEYS, LABELS
from tillwise.plans.star_sql import LINES
from tillwise.sources.erp import CORE_TABLES

HAS_INVALID_NAME = "right(product.name, 1) NOT BETWEEN '0' AND '9'"

COLUMN_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, ordinal::INT AS ordinal,
        count(*) OVER ()::INT AS n_columns, (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM {table}) - count(cell) AS n_null,
        count(*) FILTER (cell = '') AS n_empty
    FROM (SELECT name AS column_name, cid + 1 AS ordinal FROM pragma_table_info('{table}'))
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    ) USING (column_name)
    GROUP BY column_name, ordinal""" for table in CORE_TABLES)

FUTURE_DATED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n_dated,
        count(*) FILTER ({column} > TIMESTAMP '2026-06-30 23:59:59') AS n_future,
        max({column}) AS latest
    FROM {table}"""
    for table in DATED_TABLES
    for column in ("created_at", "updated_at", "placed_at")
    if column != "placed_at" or table == "erp_orders"
)

JOIN_INTEGRITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS n_rows,
        count(*) - count(key) AS n_null, count(key) FILTER (dangles) AS n_orphans,
        count(DISTINCT key) FILTER (dangles) AS n_orphan_keys
    FROM (SELECT {column} AS key, {column} NOT IN (SELECT id FROM {parent}) AS dangles FROM {child})
    """ for child, column, parent in FOREIGN_KEYS)

ORDER_LINE_RECONCILIATION = """
WITH checked AS (
    SELECT head.id AS order_id, count(item.id) AS n_lines,
        count(item.id) - count(DISTINCT item.id) AS n_repeats, subtotal,
        coalesce(sum(line_total), 0) AS lines_total, subtotal - lines_total AS gap,
        CASE WHEN n_lines = 0 THEN 'no_lines'
            WHEN n_repeats > 0 THEN 'repeated_lines'
            WHEN subtotal IS NULL OR count(line_total) < n_lines THEN 'missing_amount'
            WHEN gap <> 0 THEN 'mismatch' END AS issue
    FROM erp_orders head LEFT JOIN erp_order_items item ON item.order_id = head.id
    GROUP BY head.id, subtotal
)
SELECT order_id, issue, n_lines, n_repeats, subtotal, lines_total, gap
FROM checked WHERE issue IS NOT NULL"""

DUPLICATE_PRODUCT_NAMES = """
SELECT name AS product, count(*) AS n_products, count(DISTINCT category_id) AS n_categories,
    list(id ORDER BY id) AS product_ids
FROM erp_products WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""

DUPLICATE_CUSTOMERS = r"""
SELECT id AS customer_id, legal_name AS customer, min(id) OVER same AS first_customer_id,
    count(*) OVER same AS n_registrations,
    (SELECT count(*) FROM erp_orders WHERE erp_orders.customer_id = erp_customers.id) AS n_orders
FROM erp_customers WHERE regexp_matches(tax_id, '\d')
WINDOW same AS (PARTITION BY regexp_extract_all(tax_id, '\d'))
QUALIFY n_registrations > 1"""

LABEL_VARIANT_AUDIT = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, label,
        first_value(label) OVER (
            PARTITION BY lower(regexp_replace(label, '^[\pZ\s]+|[\pZ\s]+$', '', 'g'))
            ORDER BY n_rows DESC, label
        ) AS usual_label, n_rows
    FROM (SELECT {column} AS label, count(*) AS n_rows FROM {table} GROUP BY ALL)
    QUALIFY label <> usual_label"""
    for table, columns in LABELS.items()
    for column in columns
)

INVALID_NAME_AUDIT = f"""
WITH {LINES}
SELECT product.id AS product_id, product.name AS product, category.name AS category,
    (SELECT count(DISTINCT customer_id) FROM lines WHERE lines.product_id = product.id)
        AS n_customers
FROM erp_products product, erp_categories category
WHERE product.category_id = category.id AND {HAS_INVALID_NAME}"""

BELOW_COST_AUDIT = f"""
WITH {LINES}
SELECT product_id, product, count(*) AS n_lines,
    count(*) FILTER (unit_price < cost_price) AS n_below_cost,
    -sum(margin) FILTER (unit_price < cost_price) AS loss
FROM lines GROUP BY ALL HAVING n_below_cost > 0"""

INVALID_PRODUCT_MARGIN = f"""
WITH {LINES},
ranked AS (
    SELECT product_id AS id, sum(margin) AS earned,
        rank() OVER (ORDER BY sum(margin) DESC) AS margin_rank
    FROM lines WHERE margin IS NOT NULL GROUP BY product_id
)
SELECT id AS product_id, name AS product, earned AS margin, margin_rank
FROM erp_products product LEFT JOIN ranked USING (id)
WHERE is_active AND {HAS_INVALID_NAME}"""

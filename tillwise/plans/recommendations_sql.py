"""Product similarity reports in DuckDB SQL, using a brute-force all-pairs comparison."""

from tillwise.plans.audits_sql import HAS_INVALID_NAME
from tillwise.plans.star_sql import LINES

_MATRIX = """
pairs AS (
    SELECT DISTINCT {basket} AS basket, product FROM lines
    WHERE {basket} IS NOT NULL AND product IS NOT NULL AND {condition}
),
reach AS (SELECT product, count(*) AS n FROM pairs GROUP BY ALL),
together AS (
    SELECT one.product, two.product AS other, count(*) AS n_both
    FROM pairs one JOIN pairs two USING (basket) GROUP BY ALL
),
matrix AS (
    SELECT one.product, two.product AS other, two.n AS n_other, coalesce(n_both, 0) AS n_shared,
        n_shared / sqrt(one.n * two.n) AS similarity, n_shared * n_shared / two.n AS closeness,
        CAST(round_even(10000 * n_shared / sqrt(one.n * two.n), 0)::INT * 0.0001 AS DECIMAL(5, 4))
            AS rounded
    FROM reach one JOIN reach two ON one.product <> two.product
    LEFT JOIN together ON together.product = one.product AND together.other = two.product
)"""
_RANK = "row_number() OVER (PARTITION BY product ORDER BY closeness DESC, other)::INT AS rank"
_IS_CLEAN = f"""other NOT IN (
    SELECT product.name FROM erp_products product
    WHERE {HAS_INVALID_NAME} AND category_id IN (SELECT id FROM erp_categories))"""
_RECOMMENDATIONS = f"""
lists AS (
    SELECT product, other, rounded, {_RANK} FROM matrix WHERE n_shared > 0 QUALIFY rank <= 20
),
offers AS (
    SELECT basket,
        row_number() OVER (PARTITION BY basket ORDER BY score DESC, product)::INT AS rank,
        product, score
    FROM (
        SELECT basket, other AS product, sum(rounded)::DECIMAL(18, 4) AS score
        FROM pairs JOIN lists USING (product) GROUP BY basket, other
    ) ANTI JOIN pairs USING (basket, product)
    QUALIFY rank <= 5
)"""

BUYER_MATRIX = f"{LINES}, {_MATRIX.format(basket='customer_id', condition='true')}"

ANCHOR_RANKING = f"""
SELECT {_RANK}, other, n_other, n_shared, similarity
FROM matrix WHERE product = 'Guincho Tirvane 4100'"""

CUSTOMER_PRODUCT_PAIRS = (
    f"WITH {BUYER_MATRIX} SELECT basket AS customer_id, product FROM pairs"
)

INTERACTION_MATRIX_STATS = f"""
WITH {BUYER_MATRIX}
SELECT count(*) AS n_pairs, count(DISTINCT basket) AS n_customers,
    count(DISTINCT product) AS n_products, n_pairs / nullif(n_customers * n_products, 0) AS density,
    floor(density)::INT AS min_cell, ceil(density)::INT AS max_cell
FROM pairs"""

SIMILAR_PRODUCTS_REPORT = f"""
WITH {BUYER_MATRIX}
SELECT ranking, rank, other AS product, similarity
FROM (
    SELECT 'all' AS ranking, * FROM ({ANCHOR_RANKING})
    UNION ALL SELECT 'clean', * FROM ({ANCHOR_RANKING} AND {_IS_CLEAN})
)
WHERE rank <= 5"""

PRODUCT_SIMILARITY_PAIRS = f"""
WITH {BUYER_MATRIX} SELECT product, other, n_shared, similarity FROM matrix WHERE n_shared > 0"""

EXPORT_RECOMMENDATION_TABLE = f"""
WITH {BUYER_MATRIX}
SELECT product AS anchor_product, {_RANK}, other AS similar_product, rounded AS similarity
FROM matrix QUALIFY rank <= 20"""

CLEAN_RECOMMENDATIONS = f"""
WITH {BUYER_MATRIX}
SELECT product AS anchor_product, {_RANK}, other AS similar_product, similarity
FROM matrix WHERE {_IS_CLEAN} QUALIFY rank <= 5"""

BOUGHT_TOGETHER = f"""
WITH {LINES}, {_MATRIX.format(basket="order_id", condition="true")}
SELECT product, {_RANK}, other, n_shared, similarity
FROM matrix WHERE n_shared > 0 QUALIFY rank <= 5"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {BUYER_MATRIX},
neighbours AS (SELECT product, other, {_RANK} FROM matrix WHERE n_shared > 0 QUALIFY rank <= 3),
links AS MATERIALIZED (
    SELECT product, other FROM neighbours INTERSECT SELECT other, product FROM neighbours
),
relatives AS (
    SELECT product, product AS relative FROM reach
    UNION
    SELECT relatives.product, other FROM relatives JOIN links ON links.product = relative
)
SELECT product, min(relative) AS family, count(*) AS family_size FROM relatives GROUP BY product"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH {BUYER_MATRIX}, {_RECOMMENDATIONS} SELECT basket AS customer_id, rank, product, score FROM offers"""

RECOMMENDATION_HOLDOUT = f"""
WITH {LINES}, {_MATRIX.format(basket="customer_id", condition="year(day) < 2026")}, {_RECOMMENDATIONS},
held_out AS (
    SELECT customer_id AS basket, product FROM lines
    WHERE year(day) >= 2026 AND customer_id IN (SELECT basket FROM pairs)
        AND product IN (SELECT product FROM pairs)
    EXCEPT SELECT basket, product FROM pairs
),
offered AS (
    SELECT 'similar' AS method, basket, product FROM offers
    UNION ALL
    SELECT 'popular', basket, product
    FROM (SELECT * FROM (SELECT DISTINCT basket FROM pairs), reach)
    ANTI JOIN pairs USING (basket, product)
    QUALIFY row_number() OVER (PARTITION BY basket ORDER BY n DESC, product) <= 5
)
SELECT method, n_customers, count(basket) AS n_hits,
    count(DISTINCT basket) / nullif(n_customers, 0) AS hit_rate
FROM (
    SELECT unnest(['similar', 'popular']) AS method, count(DISTINCT basket) AS n_customers
    FROM held_out
)
LEFT JOIN (SELECT * FROM offered SEMI JOIN held_out USING (basket, product)) USING (method)
GROUP BY method, n_customers"""

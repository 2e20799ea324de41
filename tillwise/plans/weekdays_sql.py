"""Weekday reports in DuckDB SQL. Means are computed from integer cents so that ties are exact."""

from tillwise.plans.star_sql import WEEKDAY_NAMES

_WEEKDAY_MEANS = """
tills AS (
    SELECT {store} AS store, CAST(created_at AS DATE) AS day, total FROM erp_orders
    WHERE channel = 'pos' AND created_at IS NOT NULL AND {store} IS NOT NULL
),
trading_days AS (
    SELECT store, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM tills GROUP BY store
),
takings AS (
    SELECT store, day, (coalesce(sum(total), 0) * 100)::BIGINT AS cents
    FROM trading_days LEFT JOIN tills USING (store, day) GROUP BY ALL
),
means AS (
    SELECT store, dayofweek(day)::INT AS dow, count(*) AS n_days,
        count(*) FILTER (cents = 0) AS zero_days, sum(cents) / (100 * count(*)) AS avg_all_days,
        sum(cents) FILTER (cents > 0) / (100 * count(*) FILTER (cents > 0)) AS avg_selling_days
    FROM takings GROUP BY ALL
)"""

WEEKDAY_SALES_AVERAGE = f"""
WITH {_WEEKDAY_MEANS.format(store="'all'")}
SELECT dow, {WEEKDAY_NAMES}[dow + 1] AS weekday_name, * EXCLUDE (store, dow) FROM means"""

WEEKDAY_RANK_SHIFT = f"""
WITH {_WEEKDAY_MEANS.format(store="'all'")}
SELECT dow, rank() OVER (ORDER BY avg_all_days DESC)::INT AS rank_all_days,
    rank() OVER (ORDER BY avg_selling_days DESC NULLS LAST)::INT AS rank_selling_days,
    rank_all_days - rank_selling_days AS rank_shift
FROM means"""

LOCATION_WEEKDAY_AVERAGE = f"""
WITH {_WEEKDAY_MEANS.format(store="location_id")}
SELECT store AS location_id, (SELECT name FROM erp_locations WHERE id = store) AS location,
    * EXCLUDE (store), rank() OVER (PARTITION BY store ORDER BY avg_all_days) = 1 AS is_worst
FROM means"""

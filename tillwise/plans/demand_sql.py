"""Demand and forecast reports in DuckDB SQL."""

from tillwise.plans.star_sql import LINES

DEMAND = f"""
{LINES},
demand AS (
    SELECT product, date_trunc('month', day)::DATE AS month, sum(quantity)::BIGINT AS quantity
    FROM lines WHERE product IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)"""

_BACKTEST = f"""
{DEMAND},
series AS (
    SELECT product, month, coalesce(quantity, 0) AS actual,
        CASE WHEN year(month) < 2026 THEN 'train' WHEN month < '2026-04-01' THEN 'test' END AS split
    FROM (
        SELECT product,
            unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM demand GROUP BY product
    ) LEFT JOIN demand USING (product, month)
),
backtest AS (
    SELECT *, CAST(units / 3 AS DECIMAL(18, 2)) AS forecast,
        CAST(abs(actual - forecast) AS DECIMAL(18, 2)) AS abs_error
    FROM (
        SELECT *, CASE WHEN split = 'test' THEN (
            SELECT coalesce(sum(quantity), 0) FROM demand
            WHERE demand.product = series.product
                AND date_diff('month', demand.month, series.month) BETWEEN 1 AND 3
        ) END AS units
        FROM series
    )
)"""

MONTHLY_DEMAND = f"WITH {DEMAND} SELECT * FROM demand"

PRODUCT_DEMAND_LOOKUP = f"""
WITH {DEMAND} SELECT month, quantity FROM demand WHERE product = 'Caixa d''Água Velmo 85'"""

DEMAND_SERIES_SPLIT = f"WITH {_BACKTEST} SELECT * FROM series"

WALK_FORWARD_FORECAST = f"""
WITH {_BACKTEST}
SELECT product, month, actual, forecast, abs_error FROM backtest WHERE split = 'test'"""

DEMAND_FORECAST_REPORT = f"""
WITH {_BACKTEST}
SELECT product, count(*) FILTER (split = 'train')::INT AS train_months,
    min(month) FILTER (split = 'train') AS train_first,
    max(month) FILTER (split = 'train') AS train_last, count(forecast)::INT AS test_months,
    avg(abs_error) AS mae, round(coalesce(sum(units), 0) / 3)::BIGINT AS forecast_total
FROM backtest GROUP BY product"""

EXPORT_FORECAST_TABLE = f"""
WITH {_BACKTEST}
SELECT product, month, actual, forecast, if(split = 'test', 'teste', 'treino') AS period, abs_error
FROM backtest"""

FORECAST_BIAS = f"""
WITH {_BACKTEST}
SELECT product, sum(actual)::BIGINT AS actual_total,
    sum(forecast)::DECIMAL(18, 2) AS forecast_total,
    (forecast_total - actual_total)::DOUBLE / nullif(actual_total, 0) AS bias
FROM backtest WHERE split = 'test' GROUP BY product"""

FORECAST_METHOD_BACKTEST = f"""
WITH {_BACKTEST},
methods (place, method, nearest, span) AS (
    VALUES (1, 'mean_3', 1, 3), (2, 'mean_1', 1, 1), (3, 'mean_6', 1, 6), (4, 'mean_12', 1, 12),
        (5, 'last_year', 12, 1)
),
errors AS (
    SELECT product, place, method, abs(12 * actual - 12 // span * (
        SELECT coalesce(sum(quantity), 0) FROM demand
        WHERE demand.product = series.product
            AND date_diff('month', demand.month, series.month) - nearest BETWEEN 0 AND span - 1
    )) AS twelfths
    FROM series, methods WHERE split = 'test'
)
SELECT product, method, avg(twelfths) / 12 AS mae,
    row_number() OVER (PARTITION BY product ORDER BY sum(twelfths), place) = 1 AS is_best
FROM errors GROUP BY product, place, method"""

CATEGORY_SEASONALITY = f"""
WITH {LINES}
SELECT category_id, number::INT AS month_of_year,
    coalesce(sum(quantity) FILTER (month(day) = number), 0)::BIGINT AS units,
    12 * units / nullif(sum(quantity), 0) AS seasonal_index
FROM lines, range(1, 13) months (number)
WHERE category_id IS NOT NULL AND year(day) BETWEEN 2020 AND 2025 GROUP BY category_id, number"""

MULTI_STEP_DEMAND_FORECAST = f"""
WITH RECURSIVE {DEMAND},
steps AS (
    SELECT product, 0 AS horizon,
        coalesce(sum(quantity) FILTER (month = '2025-10-01'), 0)::DOUBLE AS oldest,
        coalesce(sum(quantity) FILTER (month = '2025-11-01'), 0)::DOUBLE AS middle,
        coalesce(sum(quantity) FILTER (month = '2025-12-01'), 0)::DOUBLE AS newest
    FROM demand WHERE year(month) < 2026 GROUP BY product
    UNION ALL
    SELECT product, horizon + 1, middle, newest, (oldest + middle + newest) / 3
    FROM steps WHERE horizon < 12
)
SELECT product, make_date(2026, horizon, 1) AS month, horizon, newest::DECIMAL(18, 2) AS forecast
FROM steps WHERE horizon > 0"""

TEST_MONTH_BASELINES = f"""
WITH {DEMAND}
SELECT product, tested AS month,
    coalesce(sum(quantity) FILTER (demand.month = tested), 0)::BIGINT AS actual,
    coalesce(sum(quantity) FILTER (date_diff('month', demand.month, tested) BETWEEN 1 AND 3), 0) / 3
        AS baseline
FROM demand, (SELECT make_date(2026, range, 1) AS tested FROM range(1, 4))
GROUP BY product, tested HAVING year(min(demand.month)) < 2026"""

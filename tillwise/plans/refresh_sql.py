"""Results for selected product names in DuckDB SQL, computed by filtering a full run."""

from tillwise.plans.demand_sql import EXPORT_FORECAST_TABLE
from tillwise.plans.recommendations_sql import EXPORT_RECOMMENDATION_TABLE

EXPORT_CHOSEN_RESULTS = f"""
SELECT 'fact_forecast' AS table_name, * FROM ({EXPORT_FORECAST_TABLE})
WHERE product = 'Caixa d''Água Velmo 85'
UNION ALL BY NAME
SELECT 'fact_recommendation' AS table_name, anchor_product AS product, * EXCLUDE (anchor_product)
FROM ({EXPORT_RECOMMENDATION_TABLE})
WHERE anchor_product IN ('Guincho Tirvane 4100', 'Defensa Orvala 210')"""

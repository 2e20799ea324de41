"""Tests for ML models and estimates against exact results and holdout data."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import create_erp
from tillwise import Erp
from tillwise.operators import demand_model, segments
from tillwise.operators.recommend import get_best_seller_candidates
from tillwise.operators.star import build_sales_lines
from tillwise.plans import customers, orders, sales
from tillwise.plans.star_sql import LINES

FIRST_PURCHASES_SQL = f"""
WITH {LINES}
SELECT customer_id, product, year(min(day)) < 2026 FROM lines
WHERE customer_id IS NOT NULL AND product IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_low_cardinality_input_yields_one_segment_per_distinct_point(spark, n_points):
    totals = [1] * 300 + [2**n for n in range(n_points)]
    rows = [
        {"id": n, "customer_id": n, "total": total} for n, total in enumerate(totals)
    ]
    segments_df = segments.segment_customers(create_erp(spark, erp_orders=rows).orders)
    assignments = set(rows_of(segments_df.select("avg_ticket", "segment")))
    assert len(assignments) == len({segment for _, segment in assignments}) == n_points


def test_demand_model_has_no_future_data_leakage(spark, small_folder):
    lines = build_sales_lines(Erp.open(spark, small_folder))
    is_february_or_later = F.col("day") >= datetime(2026, 2, 1).date()
    perturbed_lines = lines.withColumns(
        {
            "quantity": F.when(is_february_or_later, 500).otherwise(F.col("quantity")),
            "category_id": F.when(is_february_or_later, -1).otherwise(
                F.col("category_id")
            ),
        }
    )
    forecasts = [
        demand_model.learned_forecast(df).filter("month <= '2026-02-01'").drop("actual")
        for df in (lines, perturbed_lines)
    ]
    assert_same_rows(*map(rows_of, forecasts))

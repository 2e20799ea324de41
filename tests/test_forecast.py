"""Tests for the moving-average forecast, using series small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.comparison import rows_of
from tests.support.tables import create_df
from tillwise.operators import forecast
from tillwise.operators.forecast import Split

ROPE_MONTHLY_DEMAND = {
    "2025-10": 10,
    "2025-12": 21,
    "2026-01": 12,
    "2026-03": 9,
    "2026-04": 5,
}


def create_demand_df(spark, **products):
    rows = [
        (name, f"{m}-01", n)
        for name, months in products.items()
        for m, n in months.items()
    ]
    return create_df(spark, "product string, month date, quantity bigint", rows)


def run_backtest(demand_df, window=3, split=forecast.DEFAULT_SPLIT):
    return forecast.walk_forward(forecast.demand_series(demand_df, split), window)


def test_walk_forward_zero_fills_gaps_and_uses_prior_actuals(spark):
    fact = forecast.forecast_fact(
        run_backtest(create_demand_df(spark, rope=ROPE_MONTHLY_DEMAND))
    ).sort("month")
    assert [row[2:] for row in rows_of(fact)] == [
        (10, None, "treino", None),
        (0, None, "treino", None),
        (21, None, "treino", None),
        (12, Decimal("10.33"), "teste", Decimal("1.67")),
        (0, 11, "teste", 11),
        (9, 11, "teste", 2),
        (5, None, "treino", None),
    ]


def test_metrics_with_full_short_and_no_history(spark):
    demand_df = create_demand_df(
        spark,
        a=ROPE_MONTHLY_DEMAND,
        b={"2025-12": 9, "2026-01": 4},
        c={"2026-02": 6},
        d={"2024-01": None},
    )
    assert sorted(rows_of(forecast.forecast_metrics(run_backtest(demand_df)))) == [
        ("a", 3, date(2025, 10, 1), date(2025, 12, 1), 3, 4.89, 32),
        ("b", 1, date(2025, 12, 1), date(2025, 12, 1), 1, 1.0, 3),
        ("c", 0, None, None, 1, 6.0, 0),
        ("d", 1, date(2024, 1, 1), date(2024, 1, 1), 0, None, 0),
    ]


def test_history_excludes_months_between_train_and_test_ranges(spark):
    split = Split(date(2025, 10, 31), date(2026, 1, 1), date(2026, 2, 28))
    months = forecast.backtested_months(
        run_backtest(create_demand_df(spark, rope=ROPE_MONTHLY_DEMAND), 2, split)
    )
    assert [row.forecast for row in months.sort("month").collect()] == [5, 11]


def test_overlapping_or_reversed_ranges_and_empty_windows_are_rejected(spark):
    with pytest.raises(ValueError, match="overlaps"):
        Split(train_end=date(2026, 1, 1))
    with pytest.raises(ValueError, match="ends before"):
        Split(test_end=date(2025, 1, 1))
    with pytest.raises(ValueError, match="window"):
        run_backtest(create_demand_df(spark, rope=ROPE_MONTHLY_DEMAND), window=0)


@pytest.mark.parametrize("window", [1, 2, 5])
def test_multi_step_forecast_matches_recursive_moving_average(spark, window):
    values = [0, 0, 10, 0, 21]
    for _ in range(6):
        values.append(sum(values[-window:]) / window)
    forecast_df = forecast.multi_step_forecast(
        create_demand_df(spark, rope=ROPE_MONTHLY_DEMAND), horizon=6, window=window
    )
    predictions = [float(row.forecast) for row in forecast_df.sort("horizon").collect()]
    assert predictions == pytest.approx(values[5:], abs=0.00501)


def test_best_method_ties_are_broken_by_method_order(spark):
    constant_demand = {
        f"{year}-{month:02d}": 7 for year in (2025, 2026) for month in range(1, 13)
    }
    methods = forecast.compare_methods(
        forecast.demand_series(create_demand_df(spark, rope=constant_demand))
    )
    assert rows_of(methods.filter("is_best")) == [("rope", "mean_3", 0.0, True)]

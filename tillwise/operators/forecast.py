"""Monthly demand aggregation and moving-average forecasts for all products.

Products are keyed by name, so products with the same name share a series. Sales lines are first
aggregated by month, leaving one row per product and month regardless of sales volume.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import exact_mean, zero_if_null, safe_divide
from tillwise.functions.dates import month_start, months_apart
from tillwise.operators.calendars import fill_gaps

WINDOW = 3
TRAIN_END = date(2025, 12, 31)
TEST_START = date(2026, 1, 1)
TEST_END = date(2026, 3, 31)
UNITS_TYPE = "decimal(18,2)"
# The dashboard's Portuguese labels for history and for backtested months.
TRAIN_LABEL, TEST_LABEL = "treino", "teste"
# Method name -> inclusive (min_lag, max_lag) range of months to average.
METHODS = {
    "mean_3": (1, 3),
    "mean_1": (1, 1),
    "mean_6": (1, 6),
    "mean_12": (1, 12),
    "last_year": (12, 12),
}


@dataclass(frozen=True)
class Split:
    """Train and test date ranges. Bounds are inclusive and compared with month start dates."""

    train_end: date = TRAIN_END
    test_start: date = TEST_START
    test_end: date = TEST_END

    def __post_init__(self) -> None:
        if self.test_start <= self.train_end:
            raise ValueError("the test range overlaps the training range")
        if self.test_end < self.test_start:
            raise ValueError("the test range ends before it starts")

    def of(self, month: Column) -> Column:
        """Return the month's split label: ``train``, ``test``, or null if in neither range."""
        return F.when(month <= self.train_end, "train").when(
            month.between(self.test_start, self.test_end), "test"
        )


DEFAULT_SPLIT = Split()


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Sum ``quantity`` by product name and month, ignoring lines with a null product or day."""
    return (
        sales.filter(F.isnotnull("product") & F.isnotnull("day"))
        .groupBy("product", month_start("day").alias("month"))
        .agg(F.sum("quantity").alias("quantity"))
    )


def demand_series(demand: DataFrame, split: Split = DEFAULT_SPLIT) -> DataFrame:
    """Zero-fill each product's monthly units from first to last sale and add the split label."""
    return fill_gaps(demand, "month", ["product"]).select(
        "product",
        "month",
        zero_if_null("quantity").alias("actual"),
        split.of(F.col("month")).alias("split"),
    )


def backtest_series(
    sales: DataFrame, window: int, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Build ``demand_series`` for the test months and the last ``window`` training months.

    Earlier sales are clamped to the month before that range and later sales to the month after.
    This preserves each series' coverage of the range without gap-filling years of history.
    """
    lower_bound = F.add_months(F.lit(split.train_end), -window)
    upper_bound = F.add_months(F.lit(split.test_end), 1)
    clamped = sales.dropna(subset="day").withColumn(
        "day", F.least(F.greatest("day", lower_bound), upper_bound)
    )
    return demand_series(monthly_demand(clamped), split)


def walk_forward(series: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``forecast`` and ``abs_error`` to each test month of a ``demand_series``.

    The forecast is the sum of the previous ``window`` actuals (``window_units``) divided by
    ``window``, even if fewer are available. Months between the train and test ranges are
    excluded from the lookback window.
    """
    _validate_window(window)
    lookback_window = (
        Window.partitionBy("product", F.isnull("split"))
        .orderBy("month")
        .rowsBetween(-window, -1)
    )
    window_units = F.when(
        _is_test(), zero_if_null(F.sum("actual").over(lookback_window))
    )
    return (
        series.withColumn("window_units", window_units)
        .withColumn("forecast", moving_average(F.col("window_units"), window))
        .withColumn(
            "abs_error", F.abs(F.col("actual") - F.col("forecast")).cast(UNITS_TYPE)
        )
    )


def moving_average(units: Column, window: int) -> Column:
    """Convert a window's total units to a monthly average, rounded to two decimals."""
    return F.bround(units.cast("decimal(20,0)") / window, 2).cast(UNITS_TYPE)


def backtested_months(forecast: DataFrame) -> DataFrame:
    """Select the actual, forecast and error for each test month of ``walk_forward``."""
    return forecast.filter(_is_test()).select(
        "product", "month", "actual", "forecast", "abs_error"
    )


def forecast_metrics(forecast: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute split sizes, MAE and total forecast units per product from ``walk_forward``."""
    train_month = F.when(F.col("split") == "train", F.col("month"))
    return forecast.groupBy("product").agg(
        F.count(train_month).cast("int").alias("train_months"),
        F.min(train_month).alias("train_first"),
        F.max(train_month).alias("train_last"),
        F.count_if(_is_test()).cast("int").alias("test_months"),
        exact_mean("abs_error").alias("mae"),
        F.bround(zero_if_null(F.sum("window_units")) / window)
        .cast("bigint")
        .alias("forecast_total"),
    )


def forecast_fact(forecast: DataFrame) -> DataFrame:
    """Format ``walk_forward`` output for the dashboard: all actuals plus test-month forecasts."""
    period = F.when(_is_test(), TEST_LABEL).otherwise(TRAIN_LABEL)
    return forecast.select(
        "product", "month", "actual", "forecast", period.alias("period"), "abs_error"
    )


def forecast_bias(forecast: DataFrame) -> DataFrame:
    """Compute each product's bias over the test months as ``(forecast - actual) / actual``."""
    actual = F.sum("actual")
    predicted = F.sum("forecast").cast(UNITS_TYPE)
    return (
        backtested_months(forecast)
        .groupBy("product")
        .agg(
            actual.alias("actual_total"),
            predicted.alias("forecast_total"),
            safe_divide(predicted - actual, actual).alias("bias"),
        )
    )


def compare_methods(
    series: DataFrame, methods: Mapping[str, tuple[int, int]] = METHODS
) -> DataFrame:
    """Compute each method's MAE per product and flag the best, breaking ties by method order."""
    product_window = Window.partitionBy("product").orderBy("month")
    errors, results = {}, []
    for name, (min_lag, max_lag) in methods.items():
        # Scale errors by the method's span so they stay integers and equal errors tie exactly.
        span = max_lag - min_lag + 1
        error_col = f"error_{len(errors)}"
        units = zero_if_null(
            F.sum("actual").over(product_window.rowsBetween(-max_lag, -min_lag))
        )
        errors[error_col] = F.abs(F.col("actual") * span - units)
        mae = F.sum(error_col) / (F.count("*") * span)
        results.append(F.struct(F.lit(name).alias("method"), mae.alias("mae")))
    maes = F.col("results.mae")
    return (
        series.withColumns(errors)
        .filter(_is_test())
        .groupBy("product")
        .agg(F.array(*results).alias("results"))
        .withColumn("best", F.array_position(maes, F.array_min(maes)) - 1)
        .select("product", "best", F.posexplode("results").alias("position", "result"))
        .select(
            "product", "result.*", (F.col("position") == F.col("best")).alias("is_best")
        )
    )


def multi_step_forecast(
    demand: DataFrame,
    train_end: date = TRAIN_END,
    horizon: int = 12,
    window: int = WINDOW,
) -> DataFrame:
    """Forecast ``horizon`` months past ``train_end`` using a recursive moving average.

    The recurrence is linear, so every step is a fixed weighted sum of the last ``window``
    actuals and the whole horizon is computed in one pass.
    """
    _validate_window(window)
    last_month = F.lit(train_end.replace(day=1))
    lag_months = months_apart("month", last_month)
    recent_actuals = [
        zero_if_null(F.sum(F.when(lag_months == months_back, F.col("quantity"))))
        for months_back in reversed(range(window))
    ]
    step_forecasts = [
        sum(
            F.col("recent")[position] * weight
            for position, weight in enumerate(weights)
        )
        for weights in _compute_recursive_weights(window, horizon)
    ]
    months_ahead = F.col("step") + 1
    return (
        demand.filter(lag_months >= 0)
        .groupBy("product")
        .agg(F.array(*recent_actuals).alias("recent"))
        .select(
            "product", F.posexplode(F.array(*step_forecasts)).alias("step", "units")
        )
        .select(
            "product",
            F.add_months(last_month, months_ahead).alias("month"),
            months_ahead.alias("horizon"),
            F.bround("units", 2).cast(UNITS_TYPE).alias("forecast"),
        )
    )


def next_month_forecast(demand: DataFrame, window: int = WINDOW) -> DataFrame:
    """Forecast each product's demand for the month after the latest sale of any product."""
    _validate_window(window)
    latest_month = demand.agg(F.max("month")).scalar()
    in_window = months_apart("month", "forecast_month") <= window
    window_units = zero_if_null(F.sum(F.when(in_window, F.col("quantity"))))
    return (
        demand.withColumn("forecast_month", F.add_months(latest_month, 1))
        .groupBy("product", "forecast_month")
        .agg(
            zero_if_null(F.sum("quantity")).alias("total_units"),
            moving_average(window_units, window).alias("forecast"),
        )
        .select("product", "total_units", "forecast_month", "forecast")
    )


def category_seasonality(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute units and seasonal index (units / monthly mean) per category and month of year."""
    month = F.month("day")
    quantity = F.col("quantity")
    monthly_units = [
        zero_if_null(F.sum(F.when(month == m, quantity))) for m in range(1, 13)
    ]
    in_year_range = F.col("day").between(
        date(first_year, 1, 1), date(last_year, 12, 31)
    )
    return (
        sales.filter(F.isnotnull("category_id") & in_year_range)
        .groupBy("category_id")
        .agg(
            F.array(*monthly_units).alias("by_month"),
            F.sum(quantity).alias("all_units"),
        )
        .select(
            "category_id",
            "all_units",
            F.posexplode("by_month").alias("position", "units"),
        )
        .select(
            "category_id",
            (F.col("position") + 1).alias("month_of_year"),
            "units",
            safe_divide(F.col("units") * 12, F.col("all_units")).alias(
                "seasonal_index"
            ),
        )
    )


def _compute_recursive_weights(window: int, horizon: int) -> list[list[float]]:
    """Return the weights of the last ``window`` actuals, oldest first, for each forecast step."""
    weights = np.eye(window + horizon, window)
    for step in range(horizon):
        weights[window + step] = weights[step : window + step].mean(axis=0)
    return weights[window:].tolist()


def _is_test() -> Column:
    return F.col("split") == "test"


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError("the window must cover at least one month")

"""A global demand model for all products that, unlike a moving average, captures seasonality.

Each monthly forecast is a linear combination of the product's recent demand levels, rescaled to
that month by its category's seasonal index. The fit minimises absolute error, which is also the
evaluation metric. Squared error would over-forecast the many products with intermittent demand.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import zero_if_null, safe_divide
from tillwise.functions.dates import month_start
from tillwise.operators.forecast import DEFAULT_SPLIT, WINDOW, Split
from tillwise.sources.scratch import materialize

FEATURES = ("quarter_level", "year_level", "root_year_level", "year_ago")
LOOKBACK_MONTHS = 13
FITTING_PASSES = 5
# For n normal samples, the variance of the median is about this factor times IQR^2 / n.
_MEDIAN_VARIANCE = 0.863
# Residuals are floored at this many units, so an exactly fitted row cannot dominate the weights.
MIN_RESIDUAL = 0.1


def learned_forecast(sales: DataFrame, split: Split = DEFAULT_SPLIT) -> DataFrame:
    """Return ``actual``, moving-average ``baseline`` and model ``forecast`` for every test month.

    Covers products with sales in the training period. Seasonal indices and weights are fitted on
    training months only, and each month's features use only earlier months.
    """
    examples = materialize(_build_examples(sales, split))
    weights = fit_least_absolute_error(
        examples.filter(split.of(F.col("month")) == "train")
    )
    return examples.filter(split.of(F.col("month")) == "test").select(
        "product",
        "month",
        "actual",
        "baseline",
        F.greatest(_weighted_feature_sum(weights), F.lit(0.0)).alias("forecast"),
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Return one row with the model and baseline mean absolute errors of ``learned_forecast``."""
    return forecast.agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline_mae"),
    )


def fit_least_absolute_error(
    examples: DataFrame, n_iterations: int = FITTING_PASSES
) -> list[float]:
    """Fit ``FEATURES`` weights to predict ``actual`` using iteratively reweighted least squares.

    Each iteration is one aggregation that returns a small matrix, regardless of the row count.
    """
    sample_weight = 1 / (1 + F.abs("year_level"))
    weights = [0.0] * len(FEATURES)
    for _ in range(n_iterations):
        cross_products = [
            zero_if_null(F.sum(sample_weight * F.col(row) * F.col(column)))
            for row in FEATURES
            for column in (*FEATURES, "actual")
        ]
        normal_eqs = np.array(examples.agg(*cross_products).first()).reshape(
            len(FEATURES), -1
        )
        weights = np.linalg.lstsq(normal_eqs[:, :-1], normal_eqs[:, -1], rcond=None)[
            0
        ].tolist()
        abs_residual = F.abs(F.col("actual") - _weighted_feature_sum(weights))
        sample_weight = 1 / F.greatest(abs_residual, F.lit(MIN_RESIDUAL))
    return weights


def _build_examples(sales: DataFrame, split: Split) -> DataFrame:
    """Build the features and target for each product and every month after its first sale."""
    month = F.col("month")
    demand = materialize(
        sales.withColumn("month", month_start("day"))
        .filter(F.isnotnull("product") & (month <= split.test_end))
        .groupBy("product", "month")
        .agg(
            zero_if_null(F.sum("quantity")).alias("units"),
            F.min("category_id").alias("category_id"),
        )
    )
    training = demand.filter(month <= split.train_end)
    products = training.groupBy("product").agg(
        F.min("month").alias("first_month"), F.min("category_id").alias("category_id")
    )
    months = F.sequence(
        "first_month", F.lit(split.test_end), F.expr("INTERVAL 1 MONTH")
    )
    series = (
        products.withColumn("month", F.explode(months))
        .withColumn("month_of_year", F.month(month))
        .join(
            materialize(_compute_seasonal_indices(training)),
            ["category_id", "month_of_year"],
            "left",
        )
        .join(demand.drop("category_id"), ["product", "month"], "left")
        .select(
            "product",
            "first_month",
            "month",
            "season",
            zero_if_null("units").alias("actual"),
        )
        .fillna(1.0, "season")
    )

    def rolling_sum(column: str, min_lag: int, max_lag: int) -> Column:
        product_window = Window.partitionBy("product").orderBy("month")
        return F.sum(column).over(product_window.rowsBetween(-max_lag, -min_lag))

    def estimate_level(min_lag: int, max_lag: int) -> Column:
        """Return the deseasonalised sales rate over available lags, times this month's index."""
        rate = rolling_sum("actual", min_lag, max_lag) / rolling_sum(
            "season", min_lag, max_lag
        )
        return rate * F.col("season")

    return (
        series.withColumns(
            {
                "baseline": rolling_sum("actual", 1, WINDOW) / WINDOW,
                "quarter_level": estimate_level(1, 3),
                "year_level": estimate_level(1, 12),
                "year_ago": F.coalesce(
                    estimate_level(11, LOOKBACK_MONTHS), estimate_level(1, 12)
                ),
            }
        )
        .withColumn("root_year_level", F.sqrt(F.greatest("year_level", F.lit(0.0))))
        .filter(month > F.col("first_month"))
    )


def _compute_seasonal_indices(demand: DataFrame) -> DataFrame:
    """Compute ``season``: a category's demand per ``month_of_year`` relative to its median month.

    Taking the median across years prevents a single bulk order from being treated as seasonality.
    Indices are shrunk toward 1 by the fraction of their variance attributable to year-to-year
    noise, and equal 1 if there is only one year of data.
    """
    units = F.greatest("units", F.lit(1))
    median_units = F.median(units).over(
        Window.partitionBy("category_id", F.year("month"))
    )
    iqr = F.percentile("share", 0.75) - F.percentile("share", 0.25)
    n_years = F.count("*")
    noise_variance = F.when(n_years > 1, _MEDIAN_VARIANCE * iqr**2 / n_years)
    window = Window.partitionBy("category_id")
    noise_ratio = safe_divide(
        F.avg("noise").over(window), F.var_samp("pattern").over(window)
    )
    reliability = F.greatest(1 - noise_ratio, F.lit(0.0))
    return (
        demand.groupBy("category_id", "month")
        .agg(F.sum("units").alias("units"))
        .withColumn("share", units / median_units)
        .groupBy("category_id", F.month("month").alias("month_of_year"))
        .agg(F.median("share").alias("pattern"), noise_variance.alias("noise"))
        .withColumn("season", 1 + (F.col("pattern") - 1) * reliability)
    )


def _weighted_feature_sum(weights: list[float]) -> Column:
    return sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )

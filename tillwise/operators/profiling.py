"""Table profiling: row counts, value ranges, null counts and distributions."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tillwise.functions.arithmetic import exact_mean, safe_divide
from tillwise.functions.names import quote_identifier
from tillwise.operators.ranking import compute_rank_ranges, with_grand_totals
from tillwise.sources.scratch import materialize

_BRACKET_STEPS = 500
PERCENTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}


def profile_table(
    df: DataFrame,
    timestamp: str,
    value: str,
    subsets: Mapping[str, Column] | None = None,
    count_nulls_in: Sequence[str] = (),
) -> DataFrame:
    """Return the table's shape, time range, value range, means and null counts as one row.

    Uses a single scan. Each entry of ``subsets`` adds ``mean_<name>_<value>``, the mean over rows
    that match its condition.
    """
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.min(timestamp).alias(f"first_{timestamp}"),
        F.max(timestamp).alias(f"last_{timestamp}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        exact_mean(value).alias(f"mean_{value}"),
        *[
            exact_mean(F.when(condition, F.col(value))).alias(f"mean_{name}_{value}")
            for name, condition in (subsets or {}).items()
        ],
        *[F.count_if(F.isnull(name)).alias(f"null_{name}") for name in count_nulls_in],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and empty-string counts with the table's shape, in one scan."""
    profiles = []
    for ordinal, field in enumerate(df.schema, start=1):
        column = F.col(quote_identifier(field.name))
        is_empty = (
            column == "" if isinstance(field.dataType, StringType) else F.lit(False)
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.count_if(column.isNull()).alias("n_null"),
                F.count_if(is_empty).alias("n_empty"),
            )
        )
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*profiles).alias("profiles"))
        .select(F.lit(len(profiles)).alias("n_columns"), "n_rows", F.inline("profiles"))
        .select("column_name", "ordinal", "n_columns", "n_rows", "n_null", "n_empty")
    )


def count_future_dated_rows(df: DataFrame, cut_off: datetime) -> DataFrame:
    """Count non-null values and values after ``cut_off`` in each ``timestamp_ntz`` column."""
    cut_off_ts = F.lit(cut_off.isoformat()).cast("timestamp_ntz")
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.name).alias("n_dated"),
            F.count_if(F.col(field.name) > cut_off_ts).alias("n_future"),
            F.max(field.name).alias("latest"),
        )
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_nulls_by_group(df: DataFrame, by: str, column: str) -> DataFrame:
    """Count rows (``n``) and nulls in ``column`` (``n_missing``) per group, largest group first."""
    return (
        df.groupBy(by)
        .agg(F.count("*").alias("n"), F.count_if(F.isnull(column)).alias("n_missing"))
        .orderBy(F.desc("n"), F.asc_nulls_last(by))
    )


def compute_value_frequencies(df: DataFrame, by: str) -> DataFrame:
    """Return each value's row count (``n``) and percentage (``pct``), most frequent first."""
    counts = df.groupBy(by).agg(F.count("*").alias("n"))
    percent = (F.col("n") * 100).cast("decimal(20,0)") / F.col("overall.n")
    return (
        with_grand_totals(counts, ["n"])
        .select(by, "n", F.round(percent, 1).cast("decimal(4,1)").alias("pct"))
        .orderBy(F.desc("n"), F.asc_nulls_last(by))
    )


def count_by_year(df: DataFrame, timestamp: str) -> DataFrame:
    """Count rows for each ``year`` in the data, in ascending order with null timestamps last."""
    return (
        df.groupBy(F.year(timestamp).alias("year"))
        .agg(F.count("*").alias("n"))
        .orderBy(F.asc_nulls_last("year"))
    )


def compute_value_distribution(
    df: DataFrame, value: str, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Return the min, max, exact percentiles, mean and dispersion of non-null values as one row.

    Spark's ``percentile`` collects every distinct value in one task. To avoid that, a quantile
    sketch bounds each percentile, only the values within the bounds go through a distributed sort,
    and the result is interpolated between the two nearest ranks. ``variation`` is the coefficient
    of variation: the sample standard deviation divided by the mean.
    """
    values = df.select(value).dropna()
    double_value = F.col(value).cast("double")
    grid = F.expr(
        f"array{tuple(step / _BRACKET_STEPS for step in range(_BRACKET_STEPS + 1))}"
    )
    stats = materialize(
        values.agg(
            F.count("*").alias("n"),
            F.min(value).alias(f"min_{value}"),
            F.max(value).alias(f"max_{value}"),
            exact_mean(value).alias(f"mean_{value}"),
            F.stddev_samp(double_value).alias(f"stddev_{value}"),
            F.percentile_approx(value, grid, 4 * _BRACKET_STEPS).alias("marks"),
        )
    )
    n, min_value, max_value, _, _, approx_quantiles = stats.first()

    # Flooring out-of-range values to the previous bound preserves sort order, and therefore ranks.
    clamped = F.lit(min_value)
    margin = 2 + math.ceil(3 * _BRACKET_STEPS / max(n, 1))
    for quantile in sorted(percentiles.values()):
        step = round(quantile * _BRACKET_STEPS)
        low = approx_quantiles[step - margin] if step > margin else min_value
        high = (
            approx_quantiles[step + margin]
            if step + margin < _BRACKET_STEPS
            else max_value
        )
        clamped = F.when(F.col(value) >= low, F.least(value, F.lit(high))).otherwise(
            clamped
        )
    clamped = clamped.cast(values.schema[value].dataType).alias(value)

    def get_value_at(position: int) -> Column:
        in_range = F.lit(position).between(
            F.col("first_position"), F.col("last_position")
        )
        return F.max(F.when(in_range, double_value))

    def interpolate_percentile(quantile: float) -> Column:
        offset = quantile * (n - 1)
        lower = get_value_at(math.floor(offset) + 1)
        upper = get_value_at(math.ceil(offset) + 1)
        return lower + (upper - lower) * (offset % 1)

    exact_percentiles = compute_rank_ranges(values.select(clamped), value).agg(
        F.struct(
            *[interpolate_percentile(q).alias(name) for name, q in percentiles.items()]
        )
    )
    variation = safe_divide(F.col(f"stddev_{value}"), F.col(f"mean_{value}")).alias(
        "variation"
    )
    return stats.withColumn("exact", exact_percentiles.scalar()).select(
        *stats.columns[:2], "exact.*", *stats.columns[2:-1], variation
    )


def with_mean_median_gap(distribution: DataFrame, value: str) -> DataFrame:
    """Add the relative mean-median gap, a skew indicator, to ``compute_value_distribution``."""
    gap = safe_divide(F.col(f"mean_{value}"), F.col("median")) - 1
    return distribution.withColumn("mean_median_gap", gap)


def find_outliers(df: DataFrame, value: str, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs outside the exact quartiles (Tukey's fences).

    ``side`` is ``low`` or ``high``, and ``fence`` is the threshold that the value crossed.
    """
    quartiles = compute_value_distribution(
        df, value, {"lower": 0.25, "upper": 0.75}
    ).first()
    q1, q3 = (
        F.lit(q).cast("decimal(26,6)") for q in (quartiles.lower, quartiles.upper)
    )
    fence_offset = (q3 - q1) * F.lit(iqr_multiplier).cast("decimal(6,3)")
    lower_fence = q1 - fence_offset
    upper_fence = q3 + fence_offset
    is_low = F.col(value) < lower_fence
    return df.filter(is_low | (F.col(value) > upper_fence)).withColumns(
        {
            "side": F.when(is_low, "low").otherwise("high"),
            "fence": F.when(is_low, lower_fence).otherwise(upper_fence).cast("double"),
        }
    )


def estimate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each group's non-null count ``n`` and percentiles, within ``rank_error * n`` ranks.

    Each task reduces its rows to a small mergeable sketch, regardless of group size.
    """
    estimates = F.percentile_approx(
        value, list(percentiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            *by,
            "n",
            *[F.col("estimates")[i].alias(p) for i, p in enumerate(percentiles)],
        )
    )

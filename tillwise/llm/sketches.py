"""Mergeable quantile sketches, stored as DataFrame rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically, so its size depends on the range
of the values and not on their number. Merging sums the counts per bucket. Spark can therefore
distribute even one huge group over many tasks, and the quantiles are deterministic regardless of
partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_sketches(
    df: DataFrame, key: Sequence[str], value: Column, error: float
) -> DataFrame:
    """Return ``(*key, bucket, n)``, counting values within a relative ``error`` of each bucket.

    Values must be finite. Zero has its own bucket, and nulls are ignored.
    """
    if not 0 < error < 1:
        raise ValueError("a sketch's relative error must lie between 0 and 1")
    gamma = (1 + error) / (1 - error)
    upper_bound = F.pow(gamma, F.ceil(F.log(gamma, F.abs(value))))
    bucket = F.when(value == 0, 0.0).otherwise(
        F.signum(value) * upper_bound * (1 - error)
    )
    grouped = df.filter(value.isNotNull()).groupBy(*key, bucket.alias("bucket"))
    return grouped.agg(F.count("*").alias("n"))


def merge_sketches(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge into one sketch per ``key``, identical to a sketch built from the combined values."""
    return sketches.groupBy(*key, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, key: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's count ``n`` and one column per named quantile.

    Each estimate is the lowest bucket whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*key)
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    estimates = [
        F.min(F.when(F.col("covered") >= probability, F.col("bucket"))).alias(name)
        for name, probability in quantiles.items()
    ]
    grouped = sketches.withColumn("covered", cumulative_fraction).groupBy(*key)
    return grouped.agg(F.sum("n").alias("n"), *estimates)

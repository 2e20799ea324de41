"""Helpers for applying a small batch to a large table without a full table scan."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.skew import aggregate_for_skew_join

KEY_RANGES = 32


def filter_by_key_ranges(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Filter ``column`` to a few ranges that cover the single-column ``keys`` DataFrame.

    Ids increase over time and batches are mostly recent, so Parquet min/max statistics can skip
    most of the table before the exact join. An old outlier key only adds one extra range.
    """
    (key,) = keys.columns
    non_null_keys = keys.dropna()
    numeric_key = F.col(key).cast("double")
    min_key, max_key = (
        non_null_keys.agg(fn(numeric_key)).scalar() for fn in (F.min, F.max)
    )
    ranges = (
        non_null_keys.withColumn(
            "_range",
            F.width_bucket(numeric_key, min_key, max_key + 1, F.lit(KEY_RANGES)),
        )
        .groupBy("_range")
        .agg(F.min(key), F.max(key))
    )
    predicates = [F.col(column).between(low, high) for _, low, high in ranges.collect()]
    return table.filter(reduce(operator.or_, predicates, F.lit(False)))


def filter_by_ids(table: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Return the rows whose ``column`` value is in the single-column ``ids`` DataFrame.

    If ``ids`` is materialized and small, the table is filtered during the scan. An outer or anti
    join from the batch directly to the table would have to shuffle the table instead.
    """
    lookup_keys = aggregate_for_skew_join(ids.toDF(column), [column])
    return filter_by_key_ranges(table, column, ids).join(
        lookup_keys, column, "left_semi"
    )


def add_to_totals(
    totals: DataFrame, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``increments``, ready to upsert."""
    affected_totals = totals.join(increments, list(key_cols), "left_semi").select(
        increments.columns
    )
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in key_cols
    ]
    return affected_totals.unionByName(increments).groupBy(*key_cols).agg(*sums)

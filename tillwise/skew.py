"""Data skew helpers for distributing hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import get_shuffle_partitions


def aggregate_for_skew_join(
    df: DataFrame, join_keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per join key, with optional ``agg_exprs``, for joining to skewed data.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
    A plain aggregate is already partitioned by the key, so no shuffle follows it. Grouping by the
    key as a struct adds one shuffle of the small side and allows skew join optimization.
    """
    key_struct = F.struct(*join_keys).alias("_key")
    aggregated = (
        df.groupBy(key_struct).agg(*agg_exprs)
        if agg_exprs
        else df.select(key_struct).distinct()
    )
    return aggregated.select("_key.*", *aggregated.columns[1:])


def repartition_with_salting(
    df: DataFrame,
    partition_key: Column,
    n_salts: Column,
    salt_by: Column,
    *value_cols: Column | str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Repartition and locally sort by key, salting each hot key across ``n_salts`` partitions.

    ``partition_key`` is returned as ``owner``, and ``is_spread`` flags the rows of salted keys.
    The salt is a hash of ``salt_by``. The result has ``n_tasks`` partitions, defaulting to the
    session's shuffle partition count.
    """
    n_tasks = n_tasks or get_shuffle_partitions(df.sparkSession)
    # Map a key's salts to consecutive partitions, since hashing them could cause collisions.
    base_partition = F.pmod(F.xxhash64(partition_key), F.lit(n_tasks))
    salt = F.pmod(F.xxhash64(salt_by), n_salts)
    partition_id = ((base_partition + salt) % n_tasks).cast("int").alias("task")
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    return (
        df.select(
            partition_key.alias("owner"),
            partition_id,
            (n_salts > 1).alias("is_spread"),
            *value_cols,
        )
        .repartitionById(n_tasks, "task")
        .drop("task")
        .sortWithinPartitions("owner")
    )

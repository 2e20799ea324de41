"""Resolve the current version of each order using last-write-wins.

Versions are ordered by ``updated_at``, nulls first. Ties go to the highest ``update_id``, and any
update takes precedence over the original export. This is a total ordering, so the result is the
same regardless of how updates are duplicated, reordered or batched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.lookups import filter_by_ids
from tillwise.sources.scratch import materialize


def to_initial_versions(orders: DataFrame) -> DataFrame:
    """Convert exported orders to initial versions by adding a null ``update_id``."""
    return orders.withColumn("update_id", F.lit(None).cast("bigint"))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each order's latest update in the ``to_initial_versions`` schema (batch or stream)."""
    payload_cols = [
        c for c in updates.columns if c not in ("order_id", "update_id", "received_at")
    ]
    latest_version = F.max_by(F.struct(*payload_cols, "update_id"), _version_sort_key())
    by_order = updates.groupBy(F.col("order_id").alias("id"))
    return by_order.agg(latest_version.alias("version")).select("id", "version.*")


def filter_effective_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest update if the order is new or it supersedes ``existing``."""
    latest = materialize(get_latest_versions(updates))
    current = filter_by_ids(existing, latest.select("id")).select(
        "id", _version_sort_key().alias("stored")
    )
    return (
        latest.join(current, "id", "left")
        .filter(F.isnull("stored") | (_version_sort_key() > F.col("stored")))
        .drop("stored")
    )


def _version_sort_key() -> Column:
    return F.struct("updated_at", "update_id")

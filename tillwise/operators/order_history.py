"""SCD Type 2 order history: every version of each order with its validity interval.

Versions are ordered by ``updated_at``, nulls first. Versions with the same timestamp are
deduplicated using the ``order_versions`` tie-break, so duplicate or out-of-order updates do not
affect the result.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.lookups import filter_by_ids
from tillwise.operators.order_versions import to_initial_versions
from tillwise.operators.ranking import with_running_totals
from tillwise.sources.scratch import materialize

_SCD_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


def build_initial_history(orders: DataFrame) -> DataFrame:
    """Create one current, open-ended version for each exported order."""
    versions = to_initial_versions(orders).withColumnRenamed("id", "order_id")
    scd_defaults = {"version": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz")}
    return _with_scd_columns(versions.withColumns(scd_defaults))


def rebuild_changed_histories(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild the full history of each order changed by ``updates``, omitting unchanged orders.

    Versions are numbered with a distributed sort, which scales to any number of versions per order.
    """
    columns = history.drop(*_SCD_COLUMNS).columns
    existing = filter_by_ids(history, updates.select("order_id"), "order_id")
    candidates = existing.select(*columns, F.lit(True).alias("is_stored")).union(
        updates.select(*columns, F.lit(False))
    )
    latest_version = F.max_by(
        F.struct(*candidates.columns), F.struct("update_id", "is_stored")
    )
    deduped = materialize(
        candidates.groupBy("order_id", "updated_at")
        .agg(latest_version.alias("v"))
        .select("v.*")
    )
    changed = filter_by_ids(
        deduped, deduped.filter(~F.col("is_stored")).select("order_id"), "order_id"
    )
    numbered = materialize(
        with_running_totals(
            changed, ["updated_at"], {"version": F.lit(1)}, ["order_id"]
        )
    )
    end_times = numbered.select(
        "order_id",
        (F.col("version") - 1).alias("version"),
        F.col("updated_at").alias("valid_to"),
    )
    with_valid_to = numbered.join(end_times, ["order_id", "version"], "left")
    return _with_scd_columns(with_valid_to).select(history.columns)


def get_orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each order valid at ``as_of``, excluding orders that start later."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    return history.filter(
        has_started & (F.col("is_current") | (as_of_ts < F.col("valid_to")))
    )


def _with_scd_columns(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            "version": F.col("version").cast("int"),
            "valid_from": F.col("updated_at"),
            "is_current": F.isnull("valid_to"),
        }
    )

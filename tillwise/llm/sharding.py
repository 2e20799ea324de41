"""Split an ordered table into contiguous shards of nearly equal byte size.

Rows are range-partitioned. Per-partition totals give each partition's starting byte offset, and a
running sum within the partition gives each row's global offset. No task processes more than one
range, regardless of the number of shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.documents import text_or_empty
from tillwise.sources.scratch import materialize


def stored_size() -> Column:
    """Return a document's UTF-8 size plus one separator byte, so 1 for a null or empty text."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index in that shard.

    Rows are ordered by ``order_by``, and each is assigned to the shard containing the midpoint of
    its byte range. A shard therefore deviates from the target size by at most the largest row, and
    can be empty if one row exceeds that target. ``size`` defaults to ``stored_size``; null and
    sizes below 1 count as 1.

    Nulls sort first, ties are broken by a row hash, and duplicate rows each get their own slot.
    Input columns named ``shard`` or ``slot`` are replaced. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    tiebreaker = F.xxhash64(F.to_json(F.struct("*").dropFields("shard", "slot")))
    sized = df.select(
        F.struct(*order_by, tiebreaker).alias("order"),
        F.greatest(stored_size() if size is None else size, F.lit(1))
        .cast("bigint")
        .alias("size"),
        F.struct("*").alias("row"),
    )
    # Range boundaries are randomly sampled, so materialize the partitioning before relying on it.
    partitioned = materialize(
        sized.repartitionByRange("order").withColumn("part", F.spark_partition_id())
    )
    indexed, total_bytes = _with_prefix_sums(partitioned)

    twice_midpoint = (2 * F.col("bytes_through") - F.col("size")).cast("decimal(24,0)")
    shard = F.call_function(
        "div", twice_midpoint * n_shards, F.lit(2 * max(total_bytes, 1))
    )
    indexed = indexed.withColumn("shard", shard.cast("int"))
    shard_starts = indexed.groupBy("shard").agg(
        F.min("rows_through").alias("first_row")
    )
    indexed = indexed.join(F.broadcast(shard_starts), "shard")
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("rows_through") - F.col("first_row"))
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to ``<path>/shard=<n>/``, with file names sorting in slot order.

    A large shard is written by multiple tasks. The output path must not already exist.
    """
    (
        materialize(assign_shards(docs, n_shards))
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _with_prefix_sums(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Add inclusive running totals of bytes and rows; also return the total bytes."""
    totals = partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    offsets, n_bytes, n_rows = [], 0, 0
    for part, part_bytes, part_rows in sorted(totals):
        offsets.append({"part": part, "bytes_before": n_bytes, "rows_before": n_rows})
        n_bytes = n_bytes + part_bytes
        n_rows = n_rows + part_rows
    offsets_df = partitioned.sparkSession.createDataFrame(
        offsets, "part int, bytes_before bigint, rows_before bigint"
    )
    window = (
        Window.partitionBy("part")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        "bytes_through": F.col("bytes_before") + F.sum("size").over(window),
        "rows_through": F.col("rows_before") + F.row_number().over(window),
    }
    return (
        partitioned.join(F.broadcast(offsets_df), "part").withColumns(prefix_sums),
        n_bytes,
    )

"""Rankings and running totals that avoid moving a whole table into a single partition."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import zero_if_null
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit before the shuffle as well as after it (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def with_grand_totals(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``overall``, a struct of each measure's sum over all rows of an aggregate.

    Unlike a global window, this does not move rows into a single partition. Pass every measure of
    the aggregate, so that Spark can compute it once and reuse it.
    """
    grand_totals = totals.agg(F.struct(*[F.sum(name).alias(name) for name in measures]))
    return totals.withColumn("overall", grand_totals.scalar())


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each measure within its group, including the current row.

    ``by`` must have no nulls, and ``order_by`` no ties within a group. Rows are range-partitioned,
    and each partition's running total is offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .withColumns(
            {name: zero_if_null(F.sum(name).over(offset_window)) for name in measures}
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # With as many ranges as tasks, hash partitioning would give some tasks several and others none.
    return (
        partitioned.join(materialize(offsets), [*by, "_range"])
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns(
            {
                name: F.col(name) + F.sum(expr).over(running_window)
                for name, expr in measures.items()
            }
        )
        .drop("_range")
    )


def compute_rank_ranges(
    df: DataFrame, column: str, descending: bool = False
) -> DataFrame:
    """Compute the range of 1-based sort positions occupied by each distinct non-null value.

    Returns ``(column, first_position, last_position)``; ``first_position`` is the value's rank.
    Duplicates are aggregated before sorting, so a very frequent value costs a single row.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_n"))
    )
    sort_order = F.desc(column) if descending else F.asc(column)
    return with_running_totals(
        counts, [sort_order], {"last_position": F.col("_n")}
    ).select(
        column,
        (F.col("last_position") - F.col("_n") + 1).alias("first_position"),
        "last_position",
    )

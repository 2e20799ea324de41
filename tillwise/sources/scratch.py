"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.files import Location, OwnFolder

_scoped_tables: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_tables", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 uses delta encoding, which stores increasing integers compactly.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def create_scratch_folder(spark: SparkSession) -> str:
    """A fresh folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = _create_folder(spark)
    folder.remove_at_exit()
    return folder.path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of that table.

    Besides truncating the lineage, this gives the planner accurate size statistics, so later joins
    broadcast the result when it is small and shuffle it otherwise. It also lets adaptive query
    execution (AQE) split skewed partitions in those joins, which it cannot do when one side comes
    directly from an aggregate. ``compact`` trades write time for better compression, which is
    worthwhile for large text columns.
    """
    spark = df.sparkSession
    folder = _create_folder(spark)
    if (scoped_folders := _scoped_tables.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    path = (folder / "rows").path
    with _shuffle_cleanup_enabled(spark):
        writer = df.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {}))
        writer.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_and_count(
    df: DataFrame,
    condition: Column,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows that match ``condition`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.count_if(condition).alias("n"))
    materialized_df = materialize(observed_df, partition_by, compact)
    return materialized_df, observation.get["n"]


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block.

    Otherwise they are kept until the application exits, so a stream accumulates them indefinitely.
    """
    folders: list[OwnFolder] = []
    token = _scoped_tables.set(folders)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it ends, instead of waiting for garbage collection."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _create_folder(spark: SparkSession) -> OwnFolder:
    return Location(spark, _get_scratch_root(spark)).new_folder("tillwise-")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()

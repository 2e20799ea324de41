"""Spark session configuration required by the jobs."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RUNTIME_DEFAULTS = {
    # A hot key (a best seller or fleet customer) can account for a third of a join's rows. Without
    # this, AQE won't split a skewed partition if doing so adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so loading a wide table would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Orders can arrive arbitrarily late, so streaming state never expires and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ROWS_PER_TASK = 1_000_000
# These are compressed sizes. Sorting or grouping the rows takes roughly 20x as much memory.
_MAX_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
# The driver builds a hash table up to 7x the size of each broadcast, and holds several at once.
_MAX_BROADCAST_BYTES = 2 << 20
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_settings_lock = Lock()
# Per session: the number of active ``bounded_memory`` blocks and the original settings to restore.
_active_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding existing session settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for every expression doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The jobs add no session artifacts. Isolation would only make executors do a remote
            # class lookup for each name in generated code, and recompile it for every stream.
            "spark.sql.artifact.isolation.enabled": "false",
            # A refresh or micro-batch generates more classes than the default cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a local relation.

    Passing Spark a plain list would create an RDD, which has no size statistics and starts
    Python workers on every scan.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()


@contextmanager
def bounded_memory(largest: DataFrame) -> Iterator[None]:
    """Keep driver and per-task memory bounded as the ``largest`` input grows.

    The shuffle partition count scales with that input to limit partition size. Broadcast joins
    are chosen only from runtime statistics: static estimates use file sizes, and a few megabytes
    of Parquet can hold more rows than fit in driver memory. A join side larger than 2 MB is
    shuffled regardless of the session's broadcast threshold.

    The settings only affect actions run inside the block, so materialize results before exiting.
    Blocks may overlap across threads, and the last to exit restores the session's settings.
    """
    spark = largest.sparkSession
    n_tasks = math.ceil(largest.count() / ROWS_PER_TASK)
    with _settings_lock:
        settings = _get_bounded_memory_settings(spark, n_tasks)
        current_settings = {key: spark.conf.get(key, None) for key in settings}
        ref_count, original_settings = _active_overrides.get(
            spark, (0, current_settings)
        )
        _apply_settings(spark, settings)
        _active_overrides[spark] = ref_count + 1, original_settings
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_settings = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, original_settings
            else:
                _apply_settings(spark, original_settings)


def _get_bounded_memory_settings(
    spark: SparkSession, n_tasks: int
) -> dict[str, int | str]:
    conf = spark.conf
    parse_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    threshold = conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    broadcast_bytes = (
        -1
        if threshold.startswith("-")
        else min(parse_bytes(threshold), _MAX_BROADCAST_BYTES)
    )
    return {
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), n_tasks),
        _AQE_BROADCAST_THRESHOLD_KEY: broadcast_bytes,
        _BROADCAST_THRESHOLD_KEY: -1,
        **{
            key: min(parse_bytes(conf.get(key)), max_bytes)
            for key, max_bytes in _MAX_BYTES_PER_TASK.items()
        },
    }


def _apply_settings(spark: SparkSession, settings: dict[str, int | str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

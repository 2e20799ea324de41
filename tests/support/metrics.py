"""Collect per-task Spark metrics from an event log scoped to one block of a test."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillwise.sources.files import Location
from tillwise.sources.scratch import create_scratch_folder


class Task(NamedTuple):
    """Task metrics: input (``read``), shuffle read (``fetched``) and write (``shuffled``) rows."""

    stage: int
    read: int
    fetched: int
    shuffled: int
    bytes_shuffled: int
    bytes_written: int
    bytes_returned: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_dir = Location(spark, create_scratch_folder(spark))
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.qualified_uri()),
        conf,
    )
    tasks: list[Task] = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / log_name).read_text().split("\n")[:-1]):
        if metrics := event.get("Task Metrics"):
            input_rows = metrics["Input Metrics"]["Records Read"]
            shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write_rows = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            byte_counts = (
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                metrics["Output Metrics"]["Bytes Written"],
                metrics["Result Size"],
            )
            tasks.append(
                Task(
                    event["Stage ID"],
                    input_rows,
                    shuffle_read_rows,
                    shuffle_write_rows,
                    *byte_counts,
                )
            )

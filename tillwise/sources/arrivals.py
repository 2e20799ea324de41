"""Streaming file source for files arriving in a folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.session import apply_runtime_defaults


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its modification time."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = apply_runtime_defaults(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

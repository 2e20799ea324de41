"""Streaming query runner that applies each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.scratch import scratch_scope
from tillwise.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, Warehouse], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``apply_batch`` on each micro-batch of ``stream_df``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; without one
    it processes the available data and terminates. The checkpoint is stored in the warehouse,
    alongside the tables whose progress it tracks. To keep replays idempotent, ``apply_batch`` may
    write each table at most once and should read prior state with ``read_before_batch``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df, warehouse.for_batch(f"{name}:{batch_id}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation", (warehouse.root / "streams.checkpoints" / name).path
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

"""Streaming ingestion of CSV files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.operators.loading import separate_bad_records
from tillwise.sources.csv_folder import assemble_records
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import start_stream


def start_csv_ingest_stream(
    lines: DataFrame,
    schema: StructType,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid records from ``stream_csv_lines`` to ``table``, loading each file exactly once.

    Invalid records go to ``<table>_quarantine`` with their file, line, raw text and error reason.
    """

    def load_batch(batch_df: DataFrame, tables: Warehouse) -> None:
        valid_df, invalid_df = separate_bad_records(
            assemble_records(batch_df).drop("table_name"), schema
        )
        tables[table].append(valid_df)
        tables[f"{table}_quarantine"].append(invalid_df)

    return start_stream(table, lines, warehouse, load_batch, interval)

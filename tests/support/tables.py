"""Helpers for building small test DataFrames and Parquet tables."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.erp import SCHEMAS, Erp

Rows = Sequence[Mapping[str, object] | tuple]


def create_df(spark: SparkSession, schema_ddl: str, rows: Rows) -> DataFrame:
    """Create a DataFrame. Rows may omit columns and use ISO date strings and plain numbers for decimals."""
    return spark.createDataFrame(
        _create_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def create_erp(spark: SparkSession, **tables: Rows) -> Erp:
    """Create an ERP source from the given rows. Unspecified tables are empty."""
    return Erp(lambda name: create_df(spark, SCHEMAS[name], tables.get(name, [])))


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Append one Parquet file to each ``<folder>/<table>.parquet`` directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _create_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def csv_field(value: object) -> str:
    """Format a CSV export field. Null is empty and unquoted; text is quoted only if needed."""
    text = "" if value is None else str(value)
    needs_quotes = value == "" or any(char in text for char in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def build_csv_export(table: str, rows: Rows) -> str:
    """Return the CSV export text for an ERP table, including the header."""
    arrow_table = _create_arrow_table(SCHEMAS[table], rows)
    records = [
        arrow_table.column_names,
        *[row.values() for row in arrow_table.to_pylist()],
    ]
    return "".join(",".join(map(csv_field, record)) + "\n" for record in records)


def _create_arrow_table(schema_ddl: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    values = {
        f.name: [_coerce(row.get(f.name), f.type) for row in row_dicts] for f in schema
    }
    return pa.Table.from_pydict(values, schema)


def _coerce(value: object, dtype: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    return value

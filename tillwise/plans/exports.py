"""Profiling, schema inference and ingestion for the ERP's CSV exports.

Jobs that take ``export_folder`` read CSV files. Jobs that take ``folder`` read the landing
table ``erp_csv_records``, which holds the same data with one row per CSV record.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.names import quote_identifier
from tillwise.operators import inference, keys, loading
from tillwise.operators.ranking import union_with_label
from tillwise.session import create_literal_df
from tillwise.sources import catalog
from tillwise.sources.csv_folder import read_csv_records
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMA_FILE = "schema.sql"
STOCK_MOVEMENTS = """
    id bigint, product_variant_id bigint, location_id bigint, movement_type string,
    quantity decimal(14,3), reference_table string, reference_id bigint, employee_id bigint,
    notes string, occurred_at timestamp_ntz, created_at timestamp_ntz"""
PAYMENTS = """
    id bigint, order_id bigint, method string, installments int, amount decimal(14,2),
    status string, paid_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"""


def scan_csv_exports(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read all CSV records as string cells, including records with the wrong field count."""
    return inference.scan_cells(loading.read_sound_exports(spark, export_folder))


def infer_csv_schemas(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Infer each export's schema from a full scan and write the DDL to ``SCHEMA_FILE``."""
    columns = materialize(
        inference.infer_columns(loading.read_sound_exports(spark, export_folder))
    )
    schema_file = Warehouse(spark, target).root / SCHEMA_FILE
    schema_file.write_text(
        catalog.generate_schema_ddl(inference.collect_schemas(columns))
    )
    log.info("wrote %s", schema_file.path)
    return columns.drop("stored_type")


def ingest_csv_exports(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Infer schemas, load each export on an all-or-nothing basis and return a per-table report."""
    records = read_csv_records(spark, export_folder)
    warehouse = Warehouse(spark, target)
    errors = loading.export_faults(records, export_folder)
    schemas = inference.collect_schemas(inference.infer_columns(records))
    valid_schemas = {
        name: schema for name, schema in schemas.items() if name not in errors
    }
    loads = loading.stage_tables(records, valid_schemas, warehouse)
    for name, error in errors.items():
        loads[name] = loading.StagedLoad(
            warehouse[name], None, n_columns=0, cause=error
        )
    for name, load in loads.items():
        if load.cause:
            log.warning("refused %s: %s", name, load.cause)
            load.discard()
        else:
            load.publish()

    loaded_tables = {
        name: load.table.read() for name, load in loads.items() if not load.cause
    }
    file_counts = inference.header_records(records).groupBy("table_name").count()
    load_report = _build_load_report(spark, loads)
    return (
        load_report.join(file_counts, "table_name", "left")
        .select("table_name", F.col("count").alias("n_files"), *load_report.columns[1:])
        .join(_profile_loaded_tables(spark, loaded_tables), "table_name", "left")
        .fillna(0)
    )


def load_stock_movements(
    spark: SparkSession, export_folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite stock movements from their export, rejecting the load if any record is invalid.

    A rejected load logs the error, returns no rows and leaves the existing table unchanged.
    """
    name = "stock_movements"
    schema = StructType.fromDDL(STOCK_MOVEMENTS)
    try:
        records = loading.read_sound_exports(spark, export_folder, name)
        return loading.load_strictly(records, schema, Warehouse(spark, target), name)
    except loading.LoadRefused as exc:
        log.error("refused %s", exc)
        return create_literal_df(spark, [], STOCK_MOVEMENTS)


def cell_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count cells by type in each exported column to show why a column is inferred as text."""
    return inference.cell_type_profile(Erp.open(spark, folder).csv_records)


def inference_sample_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns whose type would be inferred incorrectly from an export's first records."""
    return inference.sample_audit(Erp.open(spark, folder).csv_records)


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag files that change a column's type and would break a previously inferred schema."""
    return inference.schema_drift(Erp.open(spark, folder).csv_records)


def discover_csv_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate primary and foreign keys in each export."""
    return keys.discover_keys(Erp.open(spark, folder).csv_records)


def create_raw_tables(
    spark: SparkSession,
    folder: str,
    database: str = "erp_raw",
    target: str | None = None,
) -> DataFrame:
    """Drop and recreate an empty typed table per export, and list the resulting columns."""
    records = Erp.open(spark, folder).csv_records
    schemas = inference.collect_schemas(inference.infer_columns(records))
    db_dir = Warehouse(spark, target).root / f"{database}.db"
    created_columns = [
        (
            name,
            ordinal,
            field.metadata.get("comment", field.name),
            field.dataType.simpleString(),
        )
        for name, table in catalog.create_tables(
            spark, schemas, database, db_dir.path
        ).items()
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    return create_literal_df(
        spark,
        created_columns,
        "table_name string, ordinal int, column_name string, stored_type string",
    )


def load_payments_with_quarantine(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load valid payments, quarantine invalid ones with a reason and return per-record outcomes."""
    records = Erp.open(spark, folder).csv_records.filter(
        F.col("table_name") == "payments"
    )
    valid, invalid = loading.separate_bad_records(
        records, StructType.fromDDL(PAYMENTS), ["record_id"]
    )
    tables = Warehouse(spark, target).store_all(
        {"payments": valid, "payments_quarantine": invalid}
    )
    loaded = tables["payments"].select(
        "record_id",
        F.lit(loading.LOADED).alias("outcome"),
        F.col("id").alias("payment_id"),
        "amount",
        "paid_at",
    )
    quarantined = tables["payments_quarantine"].select(
        "record_id", F.col("reason").alias("outcome"), "bad_column"
    )
    return quarantined.unionByName(loaded, allowMissingColumns=True)


def _build_load_report(
    spark: SparkSession, loads: Mapping[str, loading.StagedLoad]
) -> DataFrame:
    rows = [
        (
            name,
            load.n_columns,
            load.n_records,
            load.n_bad,
            "refused" if load.cause else "loaded",
        )
        for name, load in loads.items()
    ]
    schema = "table_name string, n_columns int, n_records bigint, n_bad bigint, status string"
    return create_literal_df(spark, rows, schema)


def _profile_loaded_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    if not tables:
        return create_literal_df(
            spark, [], "table_name string, n_rows bigint, n_null_cells bigint"
        )
    return (
        union_with_label(
            "table_name",
            {name: _count_nulls_per_row(df) for name, df in tables.items()},
        )
        .groupBy("table_name")
        .agg(F.count("*").alias("n_rows"), F.sum("n").alias("n_null_cells"))
    )


def _count_nulls_per_row(table: DataFrame) -> DataFrame:
    null_flags = [
        F.isnull(quote_identifier(name)).cast("int") for name in table.columns
    ]
    return table.select(sum(null_flags).alias("n"))

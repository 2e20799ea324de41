"""Streaming catch-up jobs: process all available files, stop, and return the output table.

Rerunning a job with the same ``target`` resumes from its checkpoint. To keep a stream running
instead, call its function in ``tillwise.streaming`` with an ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import loading
from tillwise.operators.similarity import EXPORTED_LIST_LENGTH
from tillwise.plans.recommendations import DEFAULT_ANCHOR
from tillwise.sources.csv_folder import stream_csv_lines
from tillwise.sources.erp import Erp, read_stream
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import ingest, orders, sales

FILES_PER_BATCH = 1000
INVOICES_TABLE = "fiscal_invoices"
INVOICES = """
    id bigint, order_id bigint, nfe_number string, nfe_access_key string, series string,
    issued_at timestamp_ntz, status string, total_amount decimal(14,2), xml_storage_uri string,
    created_at timestamp_ntz, updated_at timestamp_ntz"""


def stream_invoice_ingest(
    spark: SparkSession,
    export_folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    table: str = INVOICES_TABLE,
) -> DataFrame:
    """Ingest each invoice CSV file in a folder exactly once, keeping long fiscal codes as strings.

    ``table`` is the name of the invoice export. Files from other exports are ignored.
    """
    loading.refuse_if_any(loading.hidden_file_faults(spark, export_folder), only=table)
    warehouse = Warehouse(spark, target)
    schema = StructType.fromDDL(INVOICES)
    lines = stream_csv_lines(spark, export_folder, table, files_per_batch)
    ingest.start_csv_ingest_stream(
        lines, schema, warehouse, INVOICES_TABLE
    ).awaitTermination()
    invoices = warehouse[INVOICES_TABLE]
    return invoices.read() if invoices.exists() else spark.createDataFrame([], schema)


def stream_order_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each updated order's latest version from late, duplicate and out-of-order exports."""
    warehouse = Warehouse(spark, target)
    updates = read_stream(spark, folder, "erp_order_updates", files_per_batch)
    orders.start_current_orders_stream(updates, warehouse).awaitTermination()
    detail_cols = [
        "channel",
        "customer_id",
        "status",
        "total",
        "created_at",
        "updated_at",
    ]
    current_orders = warehouse[orders.CURRENT_ORDERS].read()
    return current_orders.select(
        F.col("id").alias("order_id"), "update_id", *detail_cols
    )


def stream_daily_pos_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update zero-filled daily POS sales, correcting past days for late-arriving orders."""
    warehouse = Warehouse(spark, target)
    order_stream = read_stream(spark, folder, "erp_orders", files_per_batch)
    orders.start_daily_sales_stream(order_stream, warehouse).awaitTermination()
    return warehouse[orders.DAILY_SALES].read()


def stream_customer_metrics(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update customer revenue, frequency and mean order value for changed or reassigned orders."""
    warehouse = Warehouse(spark, target)
    erp = Erp.open(spark, folder)
    updates = read_stream(spark, folder, "erp_order_updates", files_per_batch)
    orders.start_customer_metrics_stream(
        erp.orders, updates, warehouse
    ).awaitTermination()
    return orders.read_customer_metrics(warehouse)


def stream_fact_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the order and order line streams into the sales fact table, in any arrival order."""
    warehouse = Warehouse(spark, target)
    erp = Erp.open(spark, folder)
    order_stream = read_stream(spark, folder, "erp_orders", files_per_batch)
    item_stream = read_stream(spark, folder, "erp_order_items", files_per_batch)
    sales.start_fact_sales_stream(
        order_stream, item_stream, erp, warehouse
    ).awaitTermination()
    key_cols = ["item_id", "order_id", "customer_id", "product_id", "day", "channel"]
    return (
        warehouse[sales.LIVE_FACT]
        .read()
        .select(*key_cols, "quantity", "revenue", "margin")
    )


def stream_demand_forecast(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update next month's moving-average forecast per product name as order lines arrive."""
    warehouse = Warehouse(spark, target)
    erp = Erp.open(spark, folder)
    item_stream = read_stream(spark, folder, "erp_order_items", files_per_batch)
    sales.start_demand_forecast_stream(item_stream, erp, warehouse).awaitTermination()
    return warehouse[sales.NEXT_MONTH_FORECAST].read()


def stream_similar_products(
    spark: SparkSession,
    folder: str,
    anchor: str = DEFAULT_ANCHOR,
    k: int = EXPORTED_LIST_LENGTH,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the ``k`` products most similar to ``anchor`` as order lines arrive."""
    warehouse = Warehouse(spark, target)
    erp = Erp.open(spark, folder)
    item_stream = read_stream(spark, folder, "erp_order_items", files_per_batch)
    sales.start_similar_products_stream(
        item_stream, erp, warehouse, anchor, k
    ).awaitTermination()
    return warehouse[sales.SIMILAR_PRODUCTS].read()

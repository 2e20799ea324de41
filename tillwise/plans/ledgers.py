"""Reports that join the landed payment, return and stock exports with orders and sales.

An export may contain the same id more than once; deduplication keeps the latest record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import forecast, ledgers, loading
from tillwise.operators.star import build_sales_lines
from tillwise.plans.exports import PAYMENTS, STOCK_MOVEMENTS
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize

RETURN_ITEMS = """
    id bigint, return_id bigint, order_item_id bigint, quantity decimal(14,3), action string,
    exchange_variant_id bigint, unit_refund_amount decimal(14,2)"""


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find paid orders whose settled payments do not sum to the order total."""
    erp = Erp.open(spark, folder)
    payments = _parse_export_records(
        erp, "payments", PAYMENTS, "order_id", "status", "amount"
    ).filter("is_sound")
    return ledgers.find_payment_mismatches(
        erp.orders, ledgers.get_latest_records(payments)
    )


def net_sales_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's return rate and revenue net of refunds.

    A return with an unparseable value still contributes its successfully parsed fields.
    """
    erp = Erp.open(spark, folder)
    columns = ["order_item_id", "quantity", "action", "unit_refund_amount"]
    returns = _parse_export_records(erp, "return_items", RETURN_ITEMS, *columns).dropna(
        subset="id"
    )
    return ledgers.net_sales(
        build_sales_lines(erp), ledgers.get_latest_records(returns)
    )


def stock_cover(
    spark: SparkSession, folder: str, window: int = forecast.WINDOW
) -> DataFrame:
    """Compute months of stock cover per product name, based on its recent sales rate."""
    erp = Erp.open(spark, folder)
    columns = [
        "product_variant_id",
        "location_id",
        "movement_type",
        "quantity",
        "occurred_at",
    ]
    movements = _parse_export_records(
        erp, "stock_movements", STOCK_MOVEMENTS, *columns
    ).filter("is_sound")
    latest_movements = ledgers.get_latest_records(
        movements.dropna(subset=["id", "quantity", "occurred_at"])
    )
    demand = forecast.monthly_demand(build_sales_lines(erp))
    return ledgers.stock_cover(
        erp, ledgers.stock_on_hand(latest_movements), demand, window
    )


def _parse_export_records(
    erp: Erp, table: str, schema: str, *columns: str
) -> DataFrame:
    """Select columns of records with the right field count; ``is_sound`` marks fully valid rows."""
    records = erp.csv_records.filter(F.col("table_name") == table)
    field_paths = [f"row.{name}" for name in ("id", *columns)]
    parsed = loading.parse_records(records, StructType.fromDDL(schema))
    # Materialize before filtering; otherwise predicate pushdown would parse every field again.
    materialized = materialize(parsed.select("record_id", "outcome", *field_paths))
    complete = materialized.filter(F.col("outcome") != loading.FIELD_COUNT)
    return complete.withColumn("is_sound", F.col("outcome") == loading.LOADED).drop(
        "outcome"
    )

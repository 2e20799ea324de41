"""Data quality reports on the loaded tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import run_concurrently
from tillwise.operators import audits, profiling
from tillwise.operators.ranking import union_all, union_with_label
from tillwise.operators.star import build_sales_lines
from tillwise.sources.erp import CORE_TABLES, Erp

CUT_OFF = datetime(2026, 6, 30, 23, 59, 59)
DATED_TABLES = ("erp_orders", "erp_customers", "erp_products", "erp_variants")
# The text columns that reports filter or group by.
LABELS = {
    "erp_orders": ("channel", "status"),
    "erp_products": ("name",),
    "erp_categories": ("name",),
    "erp_addresses": ("state",),
}
# Child table, foreign key column, and the parent table whose id it references.
FOREIGN_KEYS = (
    ("erp_order_items", "order_id", "erp_orders"),
    ("erp_order_items", "product_variant_id", "erp_variants"),
    ("erp_variants", "product_id", "erp_products"),
    ("erp_products", "category_id", "erp_categories"),
    ("erp_products", "brand_id", "erp_brands"),
    ("erp_orders", "customer_id", "erp_customers"),
    ("erp_orders", "location_id", "erp_locations"),
    ("erp_addresses", "customer_id", "erp_customers"),
)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's shape and its null and empty-string counts per column."""
    erp = Erp.open(spark, folder, as_stored=True)
    profiles = run_concurrently(
        spark, CORE_TABLES, lambda name: profiling.profile_columns(erp.table(name))
    )
    return union_with_label("table_name", profiles)


def future_dated_rows(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Count timestamps after an explicit cut-off, so periods do not depend on the current time."""
    erp = Erp.open(spark, folder)
    counts = {
        name: profiling.count_future_dated_rows(erp.table(name), cut_off)
        for name in DATED_TABLES
    }
    return union_with_label("table_name", counts)


def join_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys, which drop fact rows or leave them without a label."""
    erp = Erp.open(spark, folder)
    return union_all(
        audits.audit_foreign_key(erp.table(child), column, erp.table(parent)).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report unreconciled orders, which explain gaps between order-level and line-level revenue."""
    erp = Erp.open(spark, folder)
    return audits.find_unreconciled_orders(erp.orders, erp.items)


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Report names shared by several products, which forecasts and recommendations treat as one."""
    return audits.find_duplicate_product_names(Erp.open(spark, folder).products)


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate customers, whose split order history understates their loyalty."""
    erp = Erp.open(spark, folder)
    return audits.find_duplicate_customers(erp.customers, erp.orders)


def label_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report case and whitespace variants of labels, which exact matching treats as distinct."""
    erp = Erp.open(spark, folder)

    def audit_table(table: str) -> DataFrame:
        return audits.find_label_variants(erp.table(table), LABELS[table])

    return union_with_label("table_name", run_concurrently(spark, LABELS, audit_table))


def invalid_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report products whose name lacks a model number, with their distinct customer counts."""
    return audits.invalid_name_audit(Erp.open(spark, folder))


def below_cost_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report products sold below cost and the resulting loss."""
    return audits.below_cost_audit(build_sales_lines(Erp.open(spark, folder)))


def invalid_product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report the margin of active products with invalid names, ranked among all products."""
    erp = Erp.open(spark, folder)
    return audits.invalid_product_margin(build_sales_lines(erp), erp.products)

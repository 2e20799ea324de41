"""ERP table schemas and a storage-independent accessor for the tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources.arrivals import create_file_stream_reader
from tillwise.sources.warehouse import Warehouse

_ORDER_DETAILS = """
    order_number string, channel string, customer_id bigint, salesperson_id bigint,
    location_id bigint, status string, subtotal decimal(14,2), discount_amount decimal(14,2),
    total decimal(14,2), placed_at timestamp_ntz"""
_POSTAL_ADDRESS = """
    postal_code string, street string, number int, complement string, district string,
    city string, state string, country string"""
_TAX_RATES = "icms_rate decimal(5,2), ipi_rate decimal(5,2)"
_TIMESTAMP_COLUMNS = "created_at timestamp_ntz, updated_at timestamp_ntz"

SCHEMAS = {
    "erp_orders": f"id bigint, {_ORDER_DETAILS}, {_TIMESTAMP_COLUMNS}",
    "erp_order_items": f"""
        id bigint, order_id bigint, product_variant_id bigint, quantity int,
        unit_price decimal(14,2), {_TAX_RATES}, line_total decimal(14,2)""",
    "erp_variants": f"""
        id bigint, product_id bigint, sku string, barcode_ean string, sale_price decimal(14,2),
        cost_price decimal(14,2), weight_kg decimal(10,3), {_TAX_RATES}, is_active boolean,
        {_TIMESTAMP_COLUMNS}""",
    "erp_products": f"""
        id bigint, name string, description string, brand_id bigint, category_id bigint,
        ncm_code int, unit_of_measure string, is_active boolean, {_TIMESTAMP_COLUMNS}""",
    "erp_categories": f"""
        id bigint, name string, slug string, parent_category_id bigint, is_active boolean,
        {_TIMESTAMP_COLUMNS}""",
    "erp_brands": f"id bigint, name string, country string, is_active boolean, {_TIMESTAMP_COLUMNS}",
    "erp_customers": f"""
        id bigint, person_type string, legal_name string, trade_name string, tax_id string,
        state_registration string, email string, phone string, is_active boolean, {_TIMESTAMP_COLUMNS}""",
    "erp_addresses": f"""
        id bigint, customer_id bigint, address_type string, {_POSTAL_ADDRESS},
        is_primary boolean""",
    "erp_locations": f"""
        id bigint, name string, location_type string, {_POSTAL_ADDRESS}, is_active boolean,
        {_TIMESTAMP_COLUMNS}""",
    "erp_order_updates": f"""
        update_id bigint, order_id bigint, {_ORDER_DETAILS}, {_TIMESTAMP_COLUMNS},
        received_at timestamp_ntz""",
    "erp_csv_records": """
        record_id bigint, table_name string, file_id bigint, line_no int, csv_text string""",
}

# Source tables for the star schema.
CORE_TABLES = (
    "erp_orders",
    "erp_order_items",
    "erp_variants",
    "erp_products",
    "erp_categories",
    "erp_brands",
    "erp_customers",
    "erp_addresses",
    "erp_locations",
)


def get_native_name(table: str) -> str:
    """Return the table's name in the source ERP system."""
    return "product_variants" if table == "erp_variants" else table.removeprefix("erp_")


def get_export_names(table: str) -> tuple[str, str]:
    """Return the names that a table may be exported under."""
    return table, get_native_name(table)


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a table's known columns to the types in ``SCHEMAS``, overriding the loaded types."""
    columns = set(df.columns)
    known_fields = [field for field in get_schema(table) if field.name in columns]
    return df.withColumns(
        {f.name: F.col(f.name).cast(f.dataType) for f in known_fields}
    )


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a streaming file source."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[table])
    # A plain path must be a folder; a single-name glob also matches a table stored as one file.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def _table_property(name: str) -> cached_property:
    return cached_property(lambda erp: erp.table(name))


class Erp:
    """Accessor for the ERP tables. ``table`` maps a name in ``SCHEMAS`` to its DataFrame."""

    orders = _table_property("erp_orders")
    items = _table_property("erp_order_items")
    variants = _table_property("erp_variants")
    products = _table_property("erp_products")
    categories = _table_property("erp_categories")
    brands = _table_property("erp_brands")
    customers = _table_property("erp_customers")
    addresses = _table_property("erp_addresses")
    locations = _table_property("erp_locations")
    order_updates = _table_property("erp_order_updates")
    csv_records = _table_property("erp_csv_records")

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table

    @classmethod
    def open(cls, spark: SparkSession, folder: str, as_stored: bool = False) -> "Erp":
        """Open a folder of tables, each stored as ``<table>.parquet`` or a ``Warehouse`` table.

        Parquet files are read with the schemas in ``SCHEMAS``. ``as_stored`` infers the schemas
        from the files instead, at the cost of one Spark job per table.
        """
        warehouse = Warehouse(spark, folder)

        def read_table(name: str) -> DataFrame:
            location = warehouse.root / f"{name}.parquet"
            if location.exists():
                reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
                return reader.parquet(location.path)
            for export_name in get_export_names(name):
                if warehouse[export_name].exists():
                    return cast_to_schema(warehouse[export_name].read(), name)
            raise FileNotFoundError(f"{folder} holds no table {name}")

        return cls(read_table)

    def replacing(self, **overrides: DataFrame) -> "Erp":
        """Return a copy with some tables overridden, e.g. ``erp_orders`` with a batch of orders."""
        return Erp(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

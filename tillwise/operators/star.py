"""Star schema: the sales fact table and its dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import MONEY_TOTAL_TYPE
from tillwise.functions.names import is_valid_product_name
from tillwise.session import fits_broadcast
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize

FACT_COLUMNS = (
    "item_id",
    "order_id",
    "customer_id",
    "location_id",
    "salesperson_id",
    "product_id",
    "category_id",
    "brand_id",
    "day",
    "channel",
    "status",
    "quantity",
    "unit_price",
    "cost_price",
    "revenue",
    "cost",
    "margin",
)


def build_sales_lines(erp: Erp, catalogue_first: bool = False) -> DataFrame:
    """Return one row per order line with a matching order, variant and product, in any status.

    The result contains ``FACT_COLUMNS``, the product name as ``product``, and the remaining order
    columns; Spark prunes any that the caller does not use. Revenue is the line total and margin
    is (unit price - current cost) * quantity, so order-level discounts are excluded.

    The lines are shuffled at most twice, and are joined to orders first by default. Set
    ``catalogue_first`` when grouping by order afterwards to avoid an extra shuffle.
    """
    lines = erp.items.select(
        F.col("id").alias("item_id"),
        "order_id",
        F.col("product_variant_id").alias("variant_id"),
        "quantity",
        "unit_price",
        F.col("line_total").alias("revenue"),
    )
    orders = erp.orders.withColumnRenamed("id", "order_id")
    if catalogue_first:
        joined = _join_catalogue(lines, erp).join(orders, "order_id")
    else:
        joined = _join_catalogue(lines.join(orders, "order_id"), erp)
    quantity = F.col("quantity")
    cost_price = F.col("cost_price")
    return joined.withColumns(
        {
            "day": F.col("created_at").cast("date"),
            "cost": cost_price * quantity,
            "margin": (F.col("unit_price") - cost_price) * quantity,
        }
    )


def get_sales_for_customers(erp: Erp, customers: DataFrame) -> DataFrame:
    """Return sales lines for the given customers, with only status and date as order attributes.

    The matching orders are materialized first. If there are few, the lines are filtered during
    the scan rather than shuffled.
    """
    headers = erp.orders.select("id", "customer_id", "status", "created_at")
    orders = materialize(headers.join(customers, "customer_id", "left_semi"))
    return build_sales_lines(erp.replacing(erp_orders=orders))


def get_sales_for_products(erp: Erp, products: DataFrame) -> DataFrame:
    """Return each given product's ``quantity`` per order, with ``customer_id`` and ``day``.

    Intermediate results are materialized as in ``get_sales_for_customers``. Lines are aggregated
    before the join to orders, so a very large order contributes one row per product.
    """
    variants = erp.variants.select(
        F.col("id").alias("product_variant_id"), "product_id"
    )
    selected_variants = materialize(
        variants.join(build_name_lookup(products, "product"), "product_id")
    )
    order_quantities = (
        erp.items.join(selected_variants, "product_variant_id")
        .groupBy("order_id", "product_id", "product")
        .agg(F.sum("quantity").alias("quantity"))
    )
    day = F.col("created_at").cast("date").alias("day")
    orders = erp.orders.select(F.col("id").alias("order_id"), "customer_id", day)
    return materialize(order_quantities).join(orders, "order_id")


def get_sales_for_product_names(erp: Erp, names: Sequence[str]) -> DataFrame:
    """Call ``get_sales_for_products`` for products whose name exactly matches one of ``names``."""
    return get_sales_for_products(
        erp, erp.products.filter(F.col("name").isin(list(names)))
    )


def get_order_product_pairs(erp: Erp) -> DataFrame:
    """Return the distinct ``(order_id, product)`` pairs of sales lines that have a product name.

    Lines are deduplicated before the join to orders, so a very large order contributes one row
    per product name.
    """
    lines = erp.items.select(
        "order_id", F.col("product_variant_id").alias("variant_id")
    )
    pairs = (
        _join_catalogue(lines, erp).select("order_id", "product").dropna().distinct()
    )
    return pairs.join(
        erp.orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"
    )


def build_fact_sales(erp: Erp) -> DataFrame:
    """Build the published sales fact table from the keys and measures of ``build_sales_lines``."""
    return (
        build_sales_lines(erp)
        .withColumns(
            {name: F.col(name).cast(MONEY_TOTAL_TYPE) for name in ("cost", "margin")}
        )
        .select(*FACT_COLUMNS)
    )


def build_name_lookup(df: DataFrame, entity: str, *extra_cols: str) -> DataFrame:
    """Select a master table's ``id`` and ``name`` as ``<entity>_id`` and ``<entity>`` for joins."""
    return df.select(
        F.col("id").alias(f"{entity}_id"), F.col("name").alias(entity), *extra_cols
    )


def build_dim_products(
    products: DataFrame, categories: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build the product dimension with category and brand names and a ``valid_name`` flag."""
    return (
        build_name_lookup(
            products,
            "product",
            "category_id",
            "brand_id",
            "unit_of_measure",
            "is_active",
        )
        .join(build_name_lookup(categories, "category"), "category_id", "left")
        .join(build_name_lookup(brands, "brand"), "brand_id", "left")
        .select(
            "product_id",
            "product",
            "category",
            "brand",
            F.col("unit_of_measure").alias("unit"),
            "is_active",
            is_valid_product_name(F.col("product")).alias("valid_name"),
        )
    )


def build_dim_customers(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build the customer dimension with the city and state of each customer's preferred address.

    A primary address is preferred, then a secondary one, then one with a null ``is_primary``; the
    lowest id breaks ties. Selecting it with an aggregate lets Spark partially aggregate customers
    with many addresses before the shuffle.
    """
    is_primary = F.col("is_primary")
    priority = F.struct(F.when(is_primary, 0).when(~is_primary, 1).otherwise(2), "id")
    preferred_addresses = addresses.groupBy("customer_id").agg(
        F.min_by(F.struct("city", "state"), priority).alias("home")
    )
    return (
        customers.withColumnsRenamed({"id": "customer_id", "legal_name": "customer"})
        .join(preferred_addresses, "customer_id", "left")
        .select(
            "customer_id",
            "customer",
            "trade_name",
            "person_type",
            "is_active",
            "home.*",
        )
    )


def build_dim_locations(locations: DataFrame) -> DataFrame:
    """Build the location dimension of stores and warehouses, with source values unchanged."""
    return build_name_lookup(
        locations, "location", "location_type", "city", "state", "is_active"
    )


def _join_catalogue(lines: DataFrame, erp: Erp) -> DataFrame:
    """Join variants and products to the lines, shuffling them once unless both can be broadcast.

    Spark cannot estimate a join's output size, so it would start shuffling the lines before
    detecting that a pre-joined catalogue is small enough to broadcast.
    """
    variants = erp.variants.select(
        F.col("id").alias("variant_id"), "product_id", "cost_price"
    )
    products = build_name_lookup(erp.products, "product", "category_id", "brand_id")
    if fits_broadcast(variants) and fits_broadcast(products):
        return lines.join(variants, "variant_id").join(products, "product_id")
    return lines.join(variants.join(products, "product_id"), "variant_id")

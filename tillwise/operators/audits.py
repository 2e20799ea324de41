"""Data quality checks for diagnosing mismatched totals and missing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from tillwise.functions.bitsets import count_distinct_in_word, word_index
from tillwise.functions.csv_text import strip
from tillwise.functions.names import is_valid_product_name
from tillwise.operators.ranking import compute_rank_ranges
from tillwise.operators.star import build_name_lookup, get_sales_for_products
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize


def audit_foreign_key(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return a one-row summary of null and orphaned foreign keys in ``column``.

    Rows are aggregated by key before the join, so a hot key is looked up only once.
    """
    key_counts = child.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
    is_null = F.col("id").isNull()
    is_orphan = ~is_null & F.col("found").isNull()
    return key_counts.join(
        parent.select("id", F.lit(True).alias("found")), "id", "left"
    ).agg(
        zero_if_null(F.sum("n")).alias("n_rows"),
        zero_if_null(F.sum(F.when(is_null, F.col("n")))).alias("n_null"),
        zero_if_null(F.sum(F.when(is_orphan, F.col("n")))).alias("n_orphans"),
        F.count_if(is_orphan).alias("n_orphan_keys"),
    )


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose lines don't reconcile with the subtotal, each with its first issue."""
    measures = {
        "n_lines": F.count("*"),
        "n_repeats": F.count("*") - count_distinct_in_word(F.col("id")),
        "n_without_amount": F.count_if(F.isnull("line_total")),
        "lines_total": F.sum("line_total"),
    }
    line_sums = (
        items.groupBy("order_id", word_index(F.col("id")))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupBy("order_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    discrepancy = F.col("subtotal") - F.col("lines_total")
    issue = (
        F.when(F.col("n_lines") == 0, "no_lines")
        .when(F.col("n_repeats") > 0, "repeated_lines")
        .when(F.isnull("subtotal") | (F.col("n_without_amount") > 0), "missing_amount")
        .when(discrepancy != 0, "mismatch")
    )
    return (
        orders.select(F.col("id").alias("order_id"), "subtotal")
        .join(line_sums, "order_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("n_lines", "n_repeats", "lines_total")
            }
        )
        .select(
            "order_id",
            issue.alias("issue"),
            "n_lines",
            "n_repeats",
            "subtotal",
            F.col("lines_total").cast(MONEY_TOTAL_TYPE),
            discrepancy.cast(MONEY_TOTAL_TYPE).alias("gap"),
        )
        .filter(F.col("issue").isNotNull())
    )


def find_duplicate_product_names(products: DataFrame) -> DataFrame:
    """Return duplicate product names with their category counts and product ids."""
    return (
        build_name_lookup(products, "product", "category_id")
        .filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count("*").alias("n_products"),
            F.count_distinct("category_id").alias("n_categories"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
        .filter(F.col("n_products") > 1)
    )


def find_duplicate_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers whose tax ids have the same digits, each with its order count.

    Duplicates are mapped to their group's lowest customer id rather than listed in pairs, so a
    widely shared placeholder tax id produces only one row per customer.
    """
    normalised = customers.select(
        F.col("id").alias("customer_id"),
        F.col("legal_name").alias("customer"),
        F.regexp_replace("tax_id", "[^0-9]", "").alias("digits"),
    ).filter(F.col("digits") != "")
    tax_id_groups = aggregate_for_skew_join(
        normalised,
        ["digits"],
        F.min("customer_id").alias("first_customer_id"),
        F.count("*").alias("n_registrations"),
    )
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("n_orders"))
    return (
        normalised.join(tax_id_groups.filter(F.col("n_registrations") > 1), "digits")
        .drop("digits")
        .join(order_counts, "customer_id", "left")
        .fillna(0, "n_orders")
    )


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return labels that differ from a more frequent one only in case or surrounding whitespace.

    ``usual_label`` is the most frequent spelling, with ties going to the first in code point order.
    """
    counts = materialize(
        df.unpivot([], list(columns), "column_name", "label")
        .filter(F.isnotnull("label"))
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("folded", F.lower(strip(F.col("label"))))
    )
    join_keys = ["column_name", "folded"]
    canonical_label = F.min_by("label", F.struct(-F.col("n_rows"), "label")).alias(
        "usual_label"
    )
    return (
        counts.join(
            aggregate_for_skew_join(counts, join_keys, canonical_label), join_keys
        )
        .filter(F.col("label") != F.col("usual_label"))
        .select("column_name", "label", "usual_label", "n_rows")
    )


def find_invalid_product_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return ``(product_id, product, category)`` for categorised products with no model number."""
    return (
        build_name_lookup(products, "product", "category_id")
        .filter(~is_valid_product_name(F.col("product")))
        .join(build_name_lookup(categories, "category"), "category_id")
        .select("product_id", "product", "category")
    )


def invalid_name_audit(erp: Erp, sales: DataFrame | None = None) -> DataFrame:
    """Return ``find_invalid_product_names`` with distinct customer counts, highest first.

    Pass ``sales`` with ``product_id`` and ``customer_id`` to avoid recomputing it.
    """
    invalid_products = erp.products.filter(~is_valid_product_name(F.col("name")))
    if sales is None:
        sales = get_sales_for_products(erp, invalid_products)
    customer_counts = sales.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("n_customers")
    )
    audit = find_invalid_product_names(erp.products, erp.categories).join(
        customer_counts, "product_id", "left"
    )
    return audit.fillna(0, "n_customers").orderBy(F.desc("n_customers"), "product_id")


def below_cost_audit(sales: DataFrame) -> DataFrame:
    """Return products with lines priced below cost, and the total loss on those lines."""
    below_cost = F.col("unit_price") < F.col("cost_price")
    return (
        sales.groupBy("product_id", "product")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(below_cost).alias("n_below_cost"),
            money_sum(F.when(below_cost, -F.col("margin"))).alias("loss"),
        )
        .filter(F.col("n_below_cost") > 0)
    )


def invalid_product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the margin and catalogue-wide margin rank of active products with invalid names."""
    margins = materialize(
        sales.groupBy("product_id").agg(money_sum("margin").alias("margin"))
    )
    ranks = compute_rank_ranges(margins, "margin", descending=True)
    return (
        build_name_lookup(products.filter("is_active"), "product")
        .filter(~is_valid_product_name(F.col("product")))
        .join(margins.join(ranks, "margin"), "product_id", "left")
        .select(
            "product_id",
            "product",
            "margin",
            F.col("first_position").alias("margin_rank"),
        )
    )

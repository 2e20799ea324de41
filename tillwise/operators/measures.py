"""Dashboard measures over sales lines, either joined on the fly or read from a fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tillwise.functions.dates import month_start
from tillwise.operators.graphs import find_ancestors
from tillwise.operators.loyalty import units_by_category
from tillwise.operators.ranking import with_running_totals, top_k, with_grand_totals
from tillwise.operators.star import build_name_lookup

# Bit set in the summary's "omitted" bitmask when a row is aggregated over that dimension.
GROUPING_ID_BITS = {"year": 8, "channel": 4, "category": 2, "state": 1}


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Return one row of sales KPIs, with exact order and customer counts.

    Lines are aggregated by order and then by customer, reducing the data at each step. Two
    distinct counts in one aggregate would instead shuffle every line three times.
    """
    sums = [
        F.sum(name).alias(name) for name in ("quantity", "revenue", "cost", "margin")
    ]
    by_order = sales.groupBy("order_id", "customer_id").agg(
        F.count("*").alias("n_lines"), *sums
    )
    by_customer = by_order.groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_orders"), *sums
    )
    return by_customer.agg(
        zero_if_null(F.sum("n_lines")).alias("n_lines"),
        zero_if_null(F.sum("n_orders")).alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
        F.sum("quantity").alias("units"),
        *_money_sums("revenue", "cost", "margin"),
    ).withColumn("margin_rate", _margin_rate())


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and margin by month. Undated lines get a null month."""
    return (
        sales.groupBy(month_start("day").alias("month"))
        .agg(F.count("*").alias("n_lines"), *_money_sums("revenue", "margin"))
        .withColumn("margin_rate", _margin_rate())
    )


def channel_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue, margin and share of total revenue per channel."""
    totals = sales.groupBy("channel").agg(*_money_sums("revenue", "margin"))
    share = safe_divide(F.col("revenue"), F.col("overall.revenue")).alias(
        "revenue_share"
    )
    return with_grand_totals(totals, ["revenue", "margin"]).select(
        *totals.columns, share
    )


def rank_products_by_margin(
    sales: DataFrame, products: DataFrame, categories: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` products by margin. Names are joined only for those products."""
    totals = sales.groupBy("product_id").agg(*_money_sums("revenue", "margin"))
    top_products = top_k(
        totals.dropna(subset="margin"), k, [F.desc("margin"), "product_id"]
    )
    return (
        top_products.join(
            build_name_lookup(products, "product", "category_id"), "product_id"
        )
        .join(build_name_lookup(categories, "category"), "category_id", "left")
        .select("rank", "product_id", "product", "category", "revenue", "margin")
    )


def compute_category_margin(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute margin and margin rate per category name, and the rate spread in percentage points.

    Lines without a category name are grouped under null and excluded from the spread.
    """
    rate = F.when(F.col("category").isNotNull(), F.col("margin_rate"))
    global_window = Window.partitionBy()
    return (
        sales.join(build_name_lookup(categories, "category"), "category_id", "left")
        .groupBy("category")
        .agg(*_money_sums("revenue", "margin"))
        .withColumn("margin_rate", _margin_rate())
        .withColumn(
            "spread_points",
            (F.max(rate).over(global_window) - F.min(rate).over(global_window)) * 100,
        )
    )


def rank_categories_by_units(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank category names by units sold. Ties share a rank."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("units")))
    return units_by_category(sales, categories).withColumn("rank", rank)


def roll_up_category_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate each category's sales, including those of all its descendants."""
    direct_sales = sales.groupBy(F.col("category_id").alias("node")).agg(
        F.count("*").alias("n_lines"), *_money_sums("revenue", "margin")
    )
    ancestors = find_ancestors(
        categories.select("id", "parent_category_id").toDF("node", "parent")
    )
    subtree_totals = (
        ancestors.join(direct_sales, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("n_categories"),
            zero_if_null(F.sum("n_lines")).alias("n_lines"),
            *_money_sums("revenue", "margin"),
        )
    )
    return build_name_lookup(categories, "category").join(subtree_totals, "category_id")


def rank_customers_by_margin(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers by lifetime margin and add the cumulative margin in rank order."""
    margins = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_money_sums("margin"))
        .dropna(subset="margin")
    )
    ranked = with_running_totals(
        margins,
        [F.desc("margin"), "customer_id"],
        {"rank": F.lit(1), "cumulative_margin": F.col("margin")},
    )
    names = customers.select("id", "legal_name").toDF("customer_id", "customer")
    return ranked.join(names, "customer_id", "left").select(
        "rank",
        "customer_id",
        "customer",
        "margin",
        F.col("cumulative_margin").cast(MONEY_TOTAL_TYPE),
    )


def build_sales_summary(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Build a cube of order count, revenue and margin over year, channel, category and state.

    ``sales`` must include the customer's ``state``. An order has one year, channel and state, so
    distinct order counts are additive across those dimensions. Only category needs two counts,
    per category and overall. The 16 grouping sets are then computed from a few thousand
    pre-aggregated rows.
    """
    order_dims = ["year", "channel", "state"]
    order_cols = ["order_id", *order_dims]
    lines = sales.withColumn("year", F.year("day")).join(
        build_name_lookup(categories, "category"), "category_id", "left"
    )
    # At most one row per order and category name, regardless of the order's line count.
    order_categories = lines.groupBy(*order_cols, "category").agg(
        *_money_sums("revenue", "margin")
    )
    row_number = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    pre_aggregated = (
        order_categories.withColumn("part_number", row_number)
        .groupBy(*order_dims, "category")
        .agg(
            F.count("*").alias("n_parts"),
            F.count_if(F.col("part_number") == 1).alias("n_first_parts"),
            *_money_sums("revenue", "margin"),
        )
    )
    is_category_rollup = F.grouping("category") == 1
    grouping_id = sum(F.grouping(name) * bit for name, bit in GROUPING_ID_BITS.items())
    n_orders = F.when(is_category_rollup, F.sum("n_first_parts")).otherwise(
        F.sum("n_parts")
    )
    return (
        pre_aggregated.cube(*GROUPING_ID_BITS)
        .agg(
            grouping_id.alias("omitted"),
            n_orders.alias("n_orders"),
            *_money_sums("revenue", "margin"),
        )
        .select("omitted", *GROUPING_ID_BITS, "n_orders", "revenue", "margin")
    )


def estimate_distinct_buyers(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct buyers per category and year, with all-time totals under a null year.

    Builds one HyperLogLog sketch per category and year (about 0.8% error at 14 bits). The
    all-time rows merge those sketches, so a returning customer is counted once.
    """
    yearly_sketches = (
        sales.filter(
            F.isnotnull("category_id") & F.isnotnull("customer_id") & F.isnotnull("day")
        )
        .groupBy("category_id", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
        )
    )
    return (
        yearly_sketches.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("category_id", "year")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_buyers"),
        )
    )


def _money_sums(*names: str) -> list[Column]:
    return [money_sum(name).alias(name) for name in names]


def _margin_rate() -> Column:
    return safe_divide(F.col("margin"), F.col("revenue"))

"""Reconcile the typed payment, return and stock exports with orders and sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tillwise.functions.dates import months_apart
from tillwise.operators.forecast import WINDOW
from tillwise.operators.star import build_name_lookup
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources.erp import Erp
from tillwise.sources.scratch import materialize

# Movement types whose quantity is an absolute balance rather than a delta.
STOCK_RESET_TYPES = ("opening", "recount")
_QUANTITY_TOTAL_TYPE = "decimal(38,3)"
_REFUND_TOTAL_TYPE = "decimal(38,5)"


def get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the highest ``record_id``. All null-id rows are kept."""
    return (
        df.groupBy("id", F.when(F.isnull("id"), F.col("record_id")))
        .agg(F.max_by(F.struct(*df.columns), "record_id").alias("row"))
        .select("row.*")
    )


def find_payment_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return paid orders whose settled payments don't match the total, with a likely ``issue``."""
    is_settled = F.col("status") == "settled"
    gap = F.col("gap")
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("n_payments"),
        F.count_if(is_settled).alias("n_settled"),
        money_sum(F.when(is_settled, F.col("amount"))).alias("settled_amount"),
    )
    issue = (
        F.when(F.isnull("total"), "missing_total")
        .when(F.col("n_payments") == 0, "no_payment")
        .when(F.col("n_settled") == 0, "unsettled")
        .when(gap > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.filter(F.col("status") == "paid")
        .select(F.col("id").alias("order_id"), "total")
        .join(payment_totals, "order_id", "left")
        .withColumns({name: zero_if_null(name) for name in payment_totals.columns[1:]})
        .withColumn(
            "gap", (F.col("total") - F.col("settled_amount")).cast(MONEY_TOTAL_TYPE)
        )
        .filter(~gap.eqNullSafe(0))
        .withColumn("issue", issue)
        .select(
            "order_id",
            "issue",
            "n_payments",
            "n_settled",
            "total",
            "settled_amount",
            "gap",
        )
    )


def net_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute units sold, units returned and revenue net of refunds per product.

    A return is counted once even if its sales line is duplicated. Exchanges are not refunded.
    """
    lines = materialize(
        sales.select("item_id", "product_id", "product", "quantity", "revenue")
    )
    refund = F.when(
        F.col("action") == "refund", F.col("quantity") * F.col("unit_refund_amount")
    )
    return_totals = (
        returns.groupBy(F.col("order_item_id").alias("item_id"))
        .agg(F.sum("quantity").alias("units"), F.sum(refund).alias("refund"))
        .join(lines.select("item_id", "product_id"), "item_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum("refund").alias("refund"))
    )
    sales_totals = lines.groupBy("product_id", "product").agg(
        zero_if_null(F.sum("quantity")).alias("units_sold"),
        zero_if_null(money_sum("revenue")).alias("revenue"),
    )
    return sales_totals.join(return_totals, "product_id", "left").select(
        *sales_totals.columns,
        zero_if_null("units").cast(_QUANTITY_TOTAL_TYPE).alias("units_returned"),
        zero_if_null("refund").cast(_REFUND_TOTAL_TYPE).alias("refunded"),
        (F.col("revenue") - zero_if_null("refund"))
        .cast(_REFUND_TOTAL_TYPE)
        .alias("net_revenue"),
        _divide_if_positive(zero_if_null("units"), F.col("units_sold")).alias(
            "return_rate"
        ),
    )


def stock_on_hand(movements: DataFrame) -> DataFrame:
    """Sum each variant's ``on_hand`` across locations, treating null as a separate location.

    Each balance is the latest reset plus subsequent movements, which avoids sorting the history.
    """
    ledger = materialize(
        movements.select(
            F.struct("product_variant_id", "location_id").alias("shelf"),
            F.struct("occurred_at", "id").alias("moment"),
            F.col("movement_type").isin(*STOCK_RESET_TYPES).alias("is_reset"),
            "quantity",
        )
    )
    resets = aggregate_for_skew_join(
        ledger.filter("is_reset"), ["shelf"], F.max("moment").alias("last_reset")
    )
    return (
        ledger.join(resets, "shelf", "left")
        .filter(F.isnull("last_reset") | (F.col("moment") >= F.col("last_reset")))
        .groupBy("shelf.product_variant_id")
        .agg(F.sum("quantity").alias("on_hand"))
    )


def stock_cover(
    erp: Erp, stock: DataFrame, demand: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Compute months of cover per product name from ``stock_on_hand`` and ``monthly_demand``.

    The demand rate is the mean of the ``window`` months up to the latest sale of any product.
    Negative stock is treated as zero, and cover is null unless the demand rate is positive.
    """
    variants = erp.variants.select(
        F.col("id").alias("product_variant_id"), "product_id"
    )
    on_hand = (
        build_name_lookup(erp.products, "product")
        .dropna(subset="product")
        .join(stock.join(variants, "product_variant_id"), "product_id", "left")
        .groupBy("product")
        .agg(zero_if_null(F.sum("on_hand")).cast(_QUANTITY_TOTAL_TYPE).alias("on_hand"))
    )
    demand = materialize(demand)
    demand_rates = (
        demand.filter(
            months_apart("month", demand.agg(F.max("month")).scalar()) < window
        )
        .groupBy("product")
        .agg((F.sum("quantity") / window).alias("monthly_rate"))
    )
    months_of_cover = _divide_if_positive(
        F.greatest("on_hand", F.lit(0)), F.col("monthly_rate")
    )
    stock_with_rates = on_hand.join(demand_rates, "product", "left").fillna(
        0.0, "monthly_rate"
    )
    return stock_with_rates.withColumn("months_of_cover", months_of_cover)


def _divide_if_positive(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, safe_divide(numerator, denominator))

"""Identify loyal customers: those with a high average order value and broad category diversity.

Order values always come from the order headers. Using sales lines would weight each order by its
line count and drop orders that have no lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import exact_mean, money_sum, safe_divide
from tillwise.functions.bitsets import count_distinct_in_word, word_index
from tillwise.operators.ranking import top_k, top_k_per_group
from tillwise.operators.star import build_name_lookup

Statuses = Sequence[str] | None
Scenarios = Mapping[str, Statuses]

MIN_CATEGORIES = 13
COHORT_SIZE = 10
EFFECTIVE_STATUSES = ("paid", "confirmed")
# Order statuses included in each scenario; None includes all orders.
SCENARIOS: Scenarios = {
    "all": None,
    "paid_confirmed": EFFECTIVE_STATUSES,
    "paid": ("paid",),
}


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Compute revenue, order frequency and average order value (``avg_ticket``) per customer."""
    return orders.groupBy("customer_id").agg(*_order_measures(None))


def category_diversity(sales: DataFrame) -> DataFrame:
    """Count the distinct categories each customer bought from, as ``n_categories``."""
    category = F.col("category_id")
    return (
        sales.groupBy("customer_id", word_index(category))
        .agg(count_distinct_in_word(category).alias("n"))
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n_categories"))
    )


def diversity_pass_rate(
    sales: DataFrame, min_categories: int = MIN_CATEGORIES
) -> DataFrame:
    """Return one row with the count and share of non-null customers meeting ``min_categories``."""
    n_passing = F.count_if(F.col("n_categories") >= min_categories)
    return category_diversity(_drop_null_customers(sales)).agg(
        F.count("*").alias("n_customers"),
        n_passing.alias("n_passing"),
        safe_divide(n_passing, F.count("*")).alias("pass_rate"),
    )


def loyal_customers(
    orders: DataFrame,
    sales: DataFrame,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
    statuses: Statuses = None,
) -> DataFrame:
    """Return the top ``k`` customers by average order value that meet ``min_categories``.

    ``statuses`` filters the orders used for both the order value and the category count.
    """
    eligible_customers = category_diversity(sales.filter(_has_status(statuses))).filter(
        F.col("n_categories") >= min_categories
    )
    metrics = customer_metrics(orders.filter(_has_status(statuses)))
    return top_k(
        metrics.join(eligible_customers, "customer_id"), k, _loyalty_sort_order()
    )


def loyalty_sensitivity(
    orders: DataFrame,
    sales: DataFrame,
    scenarios: Scenarios = SCENARIOS,
    min_categories: int = MIN_CATEGORIES,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Compute ``loyal_customers`` for every ``scenario`` in a single pass over the sales."""
    filters = list(scenarios.values())
    metrics = orders.groupBy("customer_id").agg(
        F.array(*[F.struct(*_order_measures(statuses)) for statuses in filters]).alias(
            "metrics"
        )
    )
    category = F.col("category_id")
    # A customer with no sales lines in a scenario gets a null count and never qualifies for it.
    counts = [
        F.when(
            F.bool_or(in_scenario),
            count_distinct_in_word(F.when(in_scenario, category)),
        )
        for in_scenario in map(_has_status, filters)
    ]
    totals = [F.sum(F.col("counts")[position]) for position in range(len(filters))]
    diversity = (
        sales.groupBy("customer_id", word_index(category))
        .agg(F.array(*counts).alias("counts"))
        .groupBy("customer_id")
        .agg(F.array(*totals).alias("n_categories"))
    )
    candidates = (
        metrics.join(diversity, "customer_id")
        .withColumn("scenario", F.lit(list(scenarios)))
        .select(
            "customer_id", F.inline(F.arrays_zip("scenario", "metrics", "n_categories"))
        )
        .filter(F.col("n_categories") >= min_categories)
        .select("scenario", "customer_id", "metrics.*", "n_categories")
    )
    ranked = top_k_per_group(candidates, ["scenario"], k, _loyalty_sort_order())
    return ranked.select("scenario", "rank", *candidates.columns[1:])


def stable_loyal_customers(
    sensitivity: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Count the ``loyalty_sensitivity`` rankings each customer is in, with best and worst rank."""
    return sensitivity.groupBy("customer_id").agg(
        F.count("*").cast("int").alias("n_scenarios"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        (F.count("*") == len(scenarios)).alias("is_stable"),
    )


def units_by_category(
    sales: DataFrame, categories: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``units`` by category name, merging same-name categories and dropping unknown ones."""
    return (
        sales.join(build_name_lookup(categories, "category"), "category_id")
        .groupBy(*group_cols, "category")
        .agg(F.sum("quantity").alias("units"))
    )


def rank_categories_by_units(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return ``units_by_category`` for a cohort's sales, sorted by units descending."""
    return units_by_category(sales, categories).orderBy(*_units_sort_order())


def top_category_by_scenario(
    sensitivity: DataFrame,
    sales: DataFrame,
    categories: DataFrame,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Return each scenario cohort's top category by units, using only that scenario's orders."""
    matching_scenarios = F.array(
        *[F.when(_has_status(s), name) for name, s in scenarios.items()]
    )
    cohorts = sensitivity.select("scenario", "customer_id")
    in_scenario = F.array_contains(matching_scenarios, F.col("scenario"))
    cohort_sales = sales.join(cohorts, "customer_id").filter(in_scenario)
    units = units_by_category(cohort_sales, categories, ["scenario"])
    return top_k_per_group(units, ["scenario"], 1, _units_sort_order()).drop("rank")


def frequency_ticket_correlation(orders: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of order frequency and average order value."""
    frequency = F.col("frequency").cast("double")
    avg_ticket = F.col("avg_ticket")
    has_variance = (F.min(frequency) < F.max(frequency)) & (
        F.min(avg_ticket) < F.max(avg_ticket)
    )
    pearson = safe_divide(
        F.covar_pop(frequency, avg_ticket),
        F.stddev_pop(frequency) * F.stddev_pop(avg_ticket),
    )
    return (
        customer_metrics(_drop_null_customers(orders))
        .filter(avg_ticket.isNotNull())
        .agg(
            F.count("*").alias("n_customers"),
            F.avg(frequency).alias("mean_frequency"),
            F.avg(avg_ticket).alias("mean_ticket"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )


def _order_measures(statuses: Statuses) -> list[Column]:
    matches_status = _has_status(statuses)
    total = F.when(matches_status, F.col("total"))
    return [
        money_sum(total).alias("revenue"),
        F.count_if(matches_status).alias("frequency"),
        exact_mean(total).alias("avg_ticket"),
    ]


def _has_status(statuses: Statuses) -> Column:
    return F.lit(True) if statuses is None else F.col("status").isin(*statuses)


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(F.col("customer_id").isNotNull())


def _loyalty_sort_order() -> list[Column]:
    return [F.desc_nulls_first("avg_ticket"), F.asc("customer_id")]


def _units_sort_order() -> list[Column]:
    return [F.desc_nulls_last("units"), F.asc_nulls_last("category")]

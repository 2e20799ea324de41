"""Tests that memory and shuffle volume stay bounded by input size. All data is synthetic."""

import numpy as np
import pytest

from tillwise import session
from tillwise.plans import recommendations, sales
from tillwise.sources.scratch import materialize

N_LINES = 60_000


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a folder of ERP tables with 20,000 customers, each with one three-line order."""
    folder = tmp_path_factory.mktemp("shop")
    orders = spark.range(0, N_LINES // 3, 1, 1)
    price_expr = "CAST(2 AS decimal(14,2))"
    catalogue = spark.range(0, 2000, 1, 1)
    tables = {
        "erp_order_items": spark.range(0, N_LINES, 1, 2).selectExpr(
            "id",
            "id div 3 AS order_id",
            "pmod(xxhash64(id), 2000) AS product_variant_id",
            "1 AS quantity",
            f"{price_expr} AS unit_price",
            f"{price_expr} AS line_total",
        ),
        "erp_orders": orders.selectExpr(
            "id", "id AS customer_id", "timestamp_ntz'2025-06-01' AS created_at"
        ),
        "erp_variants": catalogue.selectExpr(
            "id", "id AS product_id", f"{price_expr} AS cost_price"
        ),
        "erp_products": catalogue.selectExpr(
            "id", "'Part ' || id AS name", "id AS category_id"
        ),
        "erp_categories": catalogue,
        "erp_customers": orders,
        "erp_addresses": orders.selectExpr("id", "id AS customer_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_highly_compressed_table_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    compressed_df = materialize(spark.range(200_000).selectExpr("id div 1000 AS id"))
    keys_df = spark.range(100_000)
    small_df = materialize(spark.range(5))
    assert session.fits_broadcast(compressed_df)

    def is_broadcast(right_df):
        joined = keys_df.join(right_df, "id", "left_semi")
        joined.collect()
        return (
            "BroadcastHashJoin"
            in joined._jdf.queryExecution().executedPlan().toString()
        )

    with session.bounded_memory(compressed_df):
        assert is_broadcast(small_df) and not is_broadcast(compressed_df)


@pytest.mark.parametrize(
    ("limit", "size"),
    [
        ("spark.sql.autoBroadcastJoinThreshold", "10m"),
        ("spark.sql.autoBroadcastJoinThreshold", "1g"),
        ("spark.sql.adaptive.autoBroadcastJoinThreshold", "1g"),
    ],
)
def test_large_table_is_not_collected_at_any_broadcast_threshold(
    spark, configure, task_metrics, limit, size
):
    configure({limit: size})
    customers = materialize(spark.range(200_000))
    purchases = spark.range(1_000_000)
    with session.bounded_memory(purchases), task_metrics() as tasks:
        assert purchases.join(customers, "id").count() == 200_000
    assert sum(task.bytes_returned for task in tasks) < 400_000


@pytest.mark.parametrize("off", ["-1", "-1b", "0"])
def test_bounded_memory_does_not_reenable_broadcast(spark, configure, off):
    configure({"spark.sql.autoBroadcastJoinThreshold": off})
    small_df = materialize(spark.range(5))
    with session.bounded_memory(small_df):
        joined = spark.range(1000).join(small_df, "id")
        assert len(joined.collect()) == 5
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_bounded_memory_restores_config_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session.bounded_memory(spark.range(3)):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (recommendations.learned_recommendation_hits, 2),
        (recommendations.learned_recommendations, 100_000),
    ],
)
def test_training_does_not_collect_all_customers_to_driver(
    spark, shop, configure, task_metrics, job, n_rows
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "200k",
            "spark.sql.shuffle.partitions": 2,
        }
    )
    with task_metrics() as tasks:
        assert materialize(job(spark, shop)).count() == n_rows
    assert max(task.bytes_returned for task in tasks) < 100_000


def generate_purchases(spark, n_customers, basket_size, n_products):
    purchases = spark.range(n_customers * basket_size).selectExpr(
        f"id div {basket_size} AS customer_id",
        f"'Part ' || pmod(xxhash64(id), {n_products}) AS product",
    )
    return purchases.distinct()


@pytest.mark.parametrize(
    "job",
    [
        sales.dashboard_sales_summary,
        recommendations.bought_together,
        sales.sales_kpis,
        recommendations.customer_recommendations,
    ],
)
def test_shuffle_partition_count_scales_with_input_size(
    spark, shop, configure, monkeypatch, task_metrics, job
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", N_LINES // 8, raising=False)
    configure(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    with task_metrics() as tasks:
        materialize(job(spark, shop))
    assert max(task.fetched for task in tasks) < N_LINES / 2


def test_bounded_memory_applies_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    first_context, second_context = (
        session.bounded_memory(spark.range(3)) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert not session.fits_broadcast(spark.range(3))
    assert spark.conf.getAll == original_conf

"""Tests for physical plan properties that only matter at scale."""

import re
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tillwise import Erp
from tillwise.operators import forecast, loyalty, measures, ranking
from tillwise.operators.star import build_sales_lines, get_sales_for_customers
from tillwise.plans import audits, customers, recommendations, weekdays
from tillwise.session import (
    RUNTIME_DEFAULTS,
    fits_broadcast,
    create_literal_df,
    apply_runtime_defaults,
)
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources import scratch
from tillwise.sources.files import Location


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def create_skewed_df(spark, key_column, n_keys):
    """Create a DataFrame in which a third of the rows are assigned hot key 1."""
    key = F.when(F.col("id") % 3 == 0, 1).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(n_keys))
    )
    return spark.range(0, 150_000, numPartitions=8).withColumn(key_column, key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("hot", "other"),
    [("order_id", "product_variant_id"), ("product_variant_id", "order_id")],
)
@pytest.mark.parametrize(
    "report",
    [
        lambda erp: measures.sales_kpis(build_sales_lines(erp, catalogue_first=True)),
        lambda erp: loyalty.category_diversity(build_sales_lines(erp)),
        lambda erp: forecast.monthly_demand(build_sales_lines(erp)),
    ],
)
def test_hot_order_or_variant_key_uses_skew_join(spark, hot, other, report):
    ids, one = spark.range(20_000), F.lit(1)
    tables = {
        "erp_order_items": create_skewed_df(spark, hot, 20_000).withColumns(
            {other: F.pmod(F.hash("id"), F.lit(20_000)).cast("bigint")}
            | dict.fromkeys(["quantity", "unit_price", "line_total"], one)
        ),
        "erp_orders": ids.selectExpr(
            "id",
            "id AS customer_id",
            "date_from_unix_date(int(id % 900)) AS created_at",
        ),
        "erp_variants": ids.selectExpr("id", "id % 7 AS product_id", "1 AS cost_price"),
        "erp_products": ids.selectExpr(
            "id", "'' AS name", "1 AS category_id", "1 AS brand_id"
        ),
    }
    assert "skew=true" in get_executed_plan(report(Erp(tables.get)))


@pytest.mark.usefixtures("as_if_large")
def test_self_join_to_aggregate_uses_skew_join(spark):
    df = create_skewed_df(spark, "key", 20_000)
    joined = df.join(
        aggregate_for_skew_join(df, ["key"], F.count("*").alias("n")), "key"
    )
    assert "skew=true" in get_executed_plan(joined.agg(F.sum(F.col("id") * F.col("n"))))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [recommendations.bought_together, audits.invalid_name_audit]
)
@pytest.mark.parametrize(
    ("hot", "n_hot_keys"), [("order_id", 50_000), ("product_variant_id", 2000)]
)
def test_each_task_reads_under_ten_percent_of_large_shuffle(
    spark, tmp_path, configure, task_metrics, job, hot, n_hot_keys
):
    key_exprs = {
        "order_id": "id div 3",
        "product_variant_id": "pmod(xxhash64(id, 1), 2000)",
    }
    tables = {
        "erp_order_items": create_skewed_df(spark, hot, n_hot_keys).withColumns(
            {name: F.expr(expr) for name, expr in key_exprs.items() if name != hot}
        ),
        "erp_orders": spark.range(50_000).selectExpr("id", "id AS customer_id"),
        "erp_variants": spark.range(2000).selectExpr("id", "id AS product_id"),
        "erp_products": spark.range(2000).selectExpr(
            "id", "id || '?' AS name", "0L AS category_id"
        ),
        "erp_categories": spark.range(1),
    }
    for name, df in tables.items():
        df.repartition(16).write.parquet(f"{tmp_path}/{name}.parquet")
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    with task_metrics() as tasks:
        job(spark, str(tmp_path)).collect()

    reads_by_stage = defaultdict(list)
    for task in tasks:
        reads_by_stage[task.stage].append(task.fetched)
    assert (
        max(
            max(counts) / sum(counts)
            for counts in reads_by_stage.values()
            if sum(counts) > 50_000
        )
        < 0.1
    )


def test_cohort_materializes_only_required_order_columns(spark, small_folder):
    erp = Erp.open(spark, small_folder)
    files = get_sales_for_customers(
        erp, erp.orders.select("customer_id").limit(3)
    ).inputFiles()
    materialized_df = spark.read.parquet(*[file for file in files if "/rows/" in file])
    assert sorted(materialized_df.columns) == [
        "created_at",
        "customer_id",
        "id",
        "status",
    ]


def test_release_deletes_only_the_given_scratch_table(spark):
    released_df, retained_df = (scratch.materialize(spark.range(3)) for _ in range(2))
    scratch.release(released_df)
    assert not any(Location(spark, file).exists() for file in released_df.inputFiles())
    assert retained_df.count() == 3


@pytest.mark.parametrize(("n_rows", "n_odd"), [(7, 3), (0, 0)])
def test_materialize_and_count_returns_matching_row_count(spark, n_rows, n_odd):
    df, n_matched = scratch.materialize_and_count(
        spark.range(n_rows), F.col("id") % 2 == 1
    )
    assert (df.count(), n_matched) == (n_rows, n_odd)


@pytest.mark.parametrize("rows", [[], [("a", 1), (None, None)]])
def test_literal_df_fits_broadcast_threshold(spark, rows):
    df = create_literal_df(spark, rows, "name string, n int")
    assert df.dtypes == [("name", "string"), ("n", "int")]
    assert df.collect() == rows and fits_broadcast(df)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = ranking.top_k_per_group(
        create_skewed_df(spark, "key", 5), ["key"], 20, ["id"]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        get_executed_plan(top_k_df),
        re.DOTALL,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [customers.loyal_customers])
def test_no_broadcast_above_threshold(spark, small_folder, job):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(job(spark, small_folder))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(weekdays.weekday_sales_average(spark, small_folder))
    assert "EqualTo(channel,pos)" in plan
    assert "struct<channel:string,total:decimal(14,2),created_at:timestamp_ntz>" in plan


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_files = scratch.materialize(before_df).inputFiles()
    after_df = scratch.materialize(before_df)
    assert not any(Location(spark, file).exists() for file in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark)


def test_runtime_defaults_preserve_user_overrides(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    effective_conf = {
        name: apply_runtime_defaults(session).conf.get(name)
        for name in RUNTIME_DEFAULTS
    }
    assert effective_conf == RUNTIME_DEFAULTS | {key: "false"}

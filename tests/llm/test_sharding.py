import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm.sharding import assign_shards, write_shards


@pytest.fixture(autouse=True)
def several_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_shards_are_contiguous_gapless_and_balanced(spark):
    rng = random.Random(1)
    rows = [
        (i, "é" * rng.choice([0, 3, 40, 150])) for i in rng.sample(range(2000), 2000)
    ]
    sharded_rows = sorted(assign_shards(create_documents_df(spark, rows), 16).collect())
    shards = [
        (shard, list(group))
        for shard, group in groupby(sharded_rows, lambda row: row.shard)
    ]
    assert [shard for shard, _ in shards] == list(range(16))
    target_bytes = sum(len(text.encode()) + 1 for _, text in rows) / 16
    for _, group in shards:
        assert [row.slot for row in group] == list(range(len(group)))
        assert (
            abs(sum(len(row.text.encode()) + 1 for row in group) - target_bytes) <= 301
        )


def test_assigns_shard_by_midpoint_byte_offset(spark):
    rows = [(1, "a"), (2, "b" * 11), (3, None), (4, "")]
    sharded_df = assign_shards(create_documents_df(spark, rows), 4).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(rows_of(sharded_df)) == [(1, 0, 0), (2, 2, 0), (3, 3, 0), (4, 3, 1)]


def test_sharding_edge_cases_preserves_columns_and_is_independent_of_partitioning(
    spark,
):
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(7, "same")] * 3
        + [(7, "x" * 2_000_000)]
    )
    docs = create_documents_df(spark, rows)
    sharded_df = assign_shards(docs.withColumn("shard", F.lit("old")), 3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(rows_of(sharded_df.drop("shard", "slot")), rows_of(docs))
    assert sharded_df.select("shard", "slot").distinct().count() == len(rows)
    assert_same_rows(
        rows_of(sharded_df), rows_of(assign_shards(docs.repartition(5), 3))
    )


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)


def test_shard_files_are_sorted_by_doc_id(spark, tmp_path):
    write_shards(
        create_documents_df(spark, [(i, "text") for i in range(300, 0, -1)]),
        f"{tmp_path}/out",
        3,
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        doc_ids = [
            i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert doc_ids == list(range(100 * shard + 1, 100 * shard + 101))

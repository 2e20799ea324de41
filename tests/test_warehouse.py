"""Tests for atomic table commits and idempotent batch replay."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.comparison import rows_of
from tests.support.tables import create_df
from tillwise.sources.files import Location
from tillwise.sources.warehouse import MAX_PENDING_UPSERTS


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "value string, id bigint", pairs)


def read_sorted_rows(table):
    return sorted(rows_of(table.read()))


def test_reading_unpublished_table_raises(warehouse, rows):
    warehouse["t"].stage(rows(("a", 1)))
    assert not warehouse["t"].exists()
    with pytest.raises(FileNotFoundError):
        warehouse["t"].read()


def test_self_overwrite_preserves_previous_snapshot(warehouse, rows):
    original_df = warehouse.store("t", rows(("a", 1)))
    updated_df = warehouse.store("t", original_df.withColumn("value", F.upper("value")))
    assert (rows_of(original_df), rows_of(updated_df)) == ([("a", 1)], [("A", 1)])


def test_failed_write_publishes_no_tables(spark, warehouse, rows):
    warehouse.store("good", rows(("a", 1)))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        warehouse.store_all({"good": rows(("b", 2)), "bad": failing_df.toDF("n")})
    assert read_sorted_rows(warehouse["good"]) == [("a", 1)]
    assert not warehouse["bad"].exists()


def test_upsert_replaces_all_rows_with_matching_key(warehouse, rows):
    table = warehouse["t"]
    table.replace(rows(("a", 1), ("b", 1), ("c", 2), ("d", 3)))
    table.upsert(rows(("e", 1), ("f", 2), ("f", 2)), ["id"])
    table.upsert(rows(("g", 1), ("h", 4)), ["id"])
    assert read_sorted_rows(table) == [("d", 3), ("f", 2), ("f", 2), ("g", 1), ("h", 4)]


def test_upsert_writes_deltas_until_compaction_threshold(warehouse, rows):
    table = warehouse["t"]
    table.replace(rows(("kept", -1)))
    base_files = set(table.read().inputFiles())
    for n in range(MAX_PENDING_UPSERTS - 1):
        table.upsert(rows((str(n), n % 2)), ["id"])
    assert base_files < set(table.read().inputFiles())

    table.upsert(rows(("last", 1)), ["id"])
    assert not base_files & set(table.read().inputFiles())
    assert read_sorted_rows(table) == [
        (str(MAX_PENDING_UPSERTS - 2), 0),
        ("kept", -1),
        ("last", 1),
    ]


def test_append_and_upsert_reject_schema_mismatch(warehouse, rows):
    table = warehouse["t"]
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="cannot add"):
        table.append(rows(("b", 2)).drop("value"))
    with pytest.raises(ValueError, match="cannot add"):
        table.upsert(rows(("b", 2)).withColumn("value", F.lit(1)), ["id"])
    assert read_sorted_rows(table) == [("a", 1)]


def test_batch_replay_reads_same_snapshot_and_is_idempotent(warehouse, rows):
    for batch_id, expected_snapshot in [
        (0, []),
        (0, []),
        (1, [("n", 0)]),
        (1, [("n", 0)]),
    ]:
        table = warehouse.for_batch(f"stream:{batch_id}")["t"]
        assert (
            rows_of(table.read_before_batch(like=rows(("x", 9)))) == expected_snapshot
        )
        table.append(rows(("n", batch_id)))
        warehouse["t"].compact()
    assert read_sorted_rows(warehouse["t"]) == [("n", 0), ("n", 1)]


def test_previous_folders_are_retained_only_for_replay(warehouse, rows):
    for _ in range(3):
        warehouse["t"].replace(rows(("a", 1)))
    assert len(warehouse["t"].folders_in_use()) == 1
    warehouse.for_batch("stream:0")["t"].replace(rows(("b", 1)))
    assert len(warehouse["t"].folders_in_use()) == 2


def test_published_rows_cannot_be_discarded(warehouse, rows):
    table = warehouse["t"]
    staged = table.stage(rows(("a", 1)))
    table.publish(staged)
    with pytest.raises(KeyError):
        table.discard(staged)
    assert read_sorted_rows(table) == [("a", 1)]


def test_table_names_are_safe_from_path_traversal(warehouse, rows, tmp_path):
    assert rows_of(warehouse.store("../outside", rows(("a", 1)))) == [("a", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    version_file = Location(spark, str(tmp_path / "1.json"))
    version_file.create_atomically("first")
    with pytest.raises(FileExistsError):
        version_file.create_atomically("second")
    assert version_file.read_text() == "first"


def test_exposed_tables_are_visible_to_other_sessions(spark, warehouse, rows):
    warehouse["t"].replace(rows(("a", 1), ("b", 2)))
    warehouse["t"].upsert(rows(("c", 2)), ["id"])
    warehouse.expose(["t"], "exposed")
    assert sorted(rows_of(spark.newSession().table("exposed.t"))) == [
        ("a", 1),
        ("c", 2),
    ]


def test_appends_use_tiered_compaction(warehouse, rows, monkeypatch):
    monkeypatch.setattr("tillwise.sources.warehouse.FOLDERS_PER_MERGE", 2)
    table = warehouse["t"]
    for n in range(1, 10):
        table.append(rows(("a", n)), cluster_by="id")
        assert (table.version(), len(table.folders_in_use())) == (n, n.bit_count())
    assert read_sorted_rows(table) == [("a", n) for n in range(1, 10)]

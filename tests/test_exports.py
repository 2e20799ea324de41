"""Tests for CSV export schema inference and ingestion. The malformed records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import write_files, write_tables
from tillwise import Warehouse
from tillwise.plans import exports
from tillwise.sources.catalog import encode_catalog_names
from tillwise.sources.warehouse import Table

EXPORTS = {
    "order/1.csv": 'id, from ,"bar.code",price,on,seen\n1,"",0812,1_000.5,TRUE,2024-1-5\n',
    "order/2.csv": "id,from,bar.code,price,on,seen\n" + "3000000000, N/A ,7,-2,,\n" * 2,
    "ragged.csv": "id,v\n1,a\n2\n3,a,b\n",
    "blank_number.csv": 'id,v\n1,a\n"",b\n ,c\n',
    "header_only.csv": "id,name\n",
}
MOVEMENT_RECORD = '1,2,3,in,1.0005,"",,," a ""b""\nc\\",2024-01-05 10:00:00,\n'
MOVEMENTS_HEADER = "a,b,c,d,e,f,g,h,i,j,k\n"


def test_each_export_loads_atomically(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", EXPORTS)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        report = exports.ingest_csv_exports(spark, input_dir, output_dir)

    assert sorted(rows_of(report)) == [
        ("blank_number", 1, 2, 3, 2, "refused", 0, 0),
        ("header_only", 1, 2, 0, 0, "loaded", 0, 0),
        ("order", 2, 6, 3, 0, "loaded", 3, 4),
        ("ragged", 1, 2, 3, 2, "refused", 0, 0),
    ]
    warehouse = Warehouse(spark, output_dir)
    duplicate_row = (3000000000, " N/A ", "7", Decimal("-2.0"), None, None)
    first_row = (1, "", "0812", Decimal("1000.5"), True, date(2024, 1, 5))
    assert_same_rows(
        rows_of(warehouse["order"].read()), [first_row, duplicate_row, duplicate_row]
    )
    assert not warehouse["ragged"].exists()
    assert not list((tmp_path / "out" / "ragged").rglob("*.parquet"))


def test_report_is_complete_when_all_exports_are_rejected(spark, tmp_path):
    input_dir = write_files(tmp_path, {"ragged.csv": EXPORTS["ragged.csv"]})
    report = exports.ingest_csv_exports(spark, input_dir)
    assert rows_of(report) == [("ragged", 1, 2, 3, 2, "refused", 0, 0)]


def test_write_failure_does_not_block_other_tables(spark, tmp_path, monkeypatch):
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda table, df: original_stage(table, df.select("id"))
    )
    input_dir = write_files(tmp_path, {"a.csv": "id\n1\n", "b.csv": "other\n1\n"})
    report = exports.ingest_csv_exports(spark, input_dir).select("table_name", "status")
    assert sorted(rows_of(report)) == [("a", "loaded"), ("b", "refused")]


def test_export_names_map_to_unique_catalog_tables(spark, tmp_path):
    names = ["stock-levels", "stock__2dlevels", "Ação", "a", "A"]
    encoded_names = [
        "stock__2dlevels",
        "stock__5f_2dlevels",
        "A__c3__a7__c3__a3o",
        "a",
        "__41",
    ]
    assert list(encode_catalog_names(names).values()) == encoded_names
    headers = [(n, name, n, 1, "id,ID") for n, name in enumerate(names)]
    input_dir = write_tables(tmp_path, {"erp_csv_records": headers})
    created_columns = exports.create_raw_tables(
        spark, input_dir, "odd_names", str(tmp_path / "out")
    )
    columns = [(1, "id", "string"), (2, "ID", "string")]
    assert_same_rows(
        rows_of(created_columns),
        [(name, *column) for name in names for column in columns],
    )


def test_schema_ddl_is_idempotent(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", EXPORTS | {"stock-levels.csv": "id,ID\n"})
    columns = exports.infer_csv_schemas(spark, input_dir, str(tmp_path / "out"))
    types = [
        row.column_type
        for row in sorted(columns.collect())
        if row.table_name == "order"
    ]
    assert types == ["INTEGER", "TEXT", "TEXT", "NUMERIC", "BOOLEAN", "DATE"]

    statements = (tmp_path / "out" / exports.SCHEMA_FILE).read_text().split(";\n")[:-1]
    for statement in statements * 2:
        spark.sql(statement)
    assert spark.table("`order`").dtypes == [
        ("id", "bigint"),
        ("from", "string"),
        ("bar.code", "string"),
        ("price", "decimal(5,1)"),
        ("on", "boolean"),
        ("seen", "date"),
    ]


def test_stock_movements_load_preserves_values_and_duplicates(spark, tmp_path):
    files = {
        "stock_movements.csv": MOVEMENTS_HEADER + MOVEMENT_RECORD * 2,
        "other.csv": "x\n1\n",
    }
    movements = exports.load_stock_movements(spark, write_files(tmp_path, files))
    note = ' a "b"\nc\\'
    occurred_at = datetime(2024, 1, 5, 10)
    expected = (
        1,
        2,
        3,
        "in",
        Decimal("1.001"),
        "",
        None,
        None,
        note,
        occurred_at,
        None,
    )
    assert rows_of(movements) == [expected] * 2


@pytest.mark.parametrize(
    ("record", "cause"),
    [("1,2\n", "field_count"), (MOVEMENT_RECORD.replace("1.0005", "1e3"), "quantity")],
)
def test_rejected_load_preserves_existing_table(spark, tmp_path, caplog, record, cause):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_files(
        input_dir, {"stock_movements/1.csv": MOVEMENTS_HEADER + MOVEMENT_RECORD}
    )
    exports.load_stock_movements(spark, str(input_dir), output_dir)
    write_files(
        input_dir,
        {"stock_movements/2.csv": MOVEMENTS_HEADER + MOVEMENT_RECORD + record},
    )

    assert exports.load_stock_movements(spark, str(input_dir), output_dir).count() == 0
    assert cause in caplog.text and "stock_movements/2.csv" in caplog.text
    assert Warehouse(spark, output_dir)["stock_movements"].read().count() == 1


def test_missing_export_does_not_truncate_table(spark, tmp_path, warehouse):
    batches = [
        ({"stock_movements.csv": MOVEMENTS_HEADER + MOVEMENT_RECORD}, 1),
        ({"other.csv": "x\n"}, 1),
        ({"stock_movements.csv": MOVEMENTS_HEADER}, 0),
    ]
    for batch_id, (files, expected_count) in enumerate(batches):
        input_dir = write_files(tmp_path / str(batch_id), files)
        exports.load_stock_movements(spark, input_dir, warehouse.root.path)
        assert warehouse["stock_movements"].read().count() == expected_count

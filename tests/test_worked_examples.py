"""Check reports against hand-computed results on small tables with nulls, ties and zeros."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.tables import create_df, write_tables
from tillwise.cli import get_jobs
from tillwise.operators import loyalty
from tillwise.sources.erp import SCHEMAS


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def csv_records(*files):
    lines = [
        (name, file_id, line_no, text)
        for file_id, (name, *texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    return [(record_id, *line) for record_id, line in enumerate(lines)]


MONDAY = "2025-12-01 00:00:00"
TUESDAY = "2025-12-02 00:00:00"
SAMPLE_ERP_TABLES = {
    "erp_categories": table("id name", (1, "Rope"), (2, "Sail"), (3, None)),
    "erp_products": table(
        "id name category_id is_active",
        (1, "Rope 1", 1, True),
        (2, "TBD", 2, True),
        (3, "TBD", 99, True),
        (4, "", None, True),
        (5, "tbd ", 3, False),
    ),
    "erp_variants": table(
        "id product_id cost_price", (1, 1, 4), (2, 2, 10), (3, 3), (4, 77)
    ),
    "erp_customers": table(
        "id tax_id legal_name", (1, "007", "Ana"), (2, "00.7", "ANA"), (3, "-")
    ),
    "erp_addresses": table(
        "id customer_id state is_primary",
        (1, 1, "SP", False),
        (2, 1, "RJ", True),
        (3, 9, "SP"),
    ),
    "erp_locations": table("id name", (1, "Quay")),
    "erp_orders": table(
        "id customer_id channel status location_id created_at subtotal total placed_at",
        (1, 1, "pos", "paid", 1, MONDAY, 20, 20, "2026-06-30 23:59:59"),
        (2, 1, "pos", "cancelled", 1, "2025-12-03", 0, 20),
        (3, 2, "web", "confirmed", None, "2026-01-15", 15, -10),
        (4, None, None, "Paid"),
        (5, 9, "web", "paid", 5, "2026-07-01", 0, 0),
    ),
    "erp_order_items": table(
        "id order_id product_variant_id quantity unit_price line_total",
        (1, 1, 1, 2, 5, 10),
        (2, 1, 2, 1, 8, 8),
        (3, 2, 3, 3, 0, 0),
        (4, 3, 1, 1, 5, 5),
        (4, 3, 1, 1, 5, 5),
        (5, 3, 2, 0, 10, 0),
        (6, 4, 2, 3, 12),
        (7, 88, 1, 9, 5, 45),
        (8, None, 55),
    ),
    "erp_csv_records": csv_records(
        (
            "return_items",
            "a,b,c,d,e,f,g",
            "1,1,4,9,refund,,5",
            "1,1,4,0.5,refund,,5",
            "2,1,1,1,exchange,,5",
            "3,1,2,many,refund,,8",
            ",1,2,1,refund,,8",
            "4,1,2,1,refund",
        ),
        (
            "stock_movements",
            "a,b,c,d,e,f,g,h,i,j,k",
            f"1,1,1,receipt,99,,,,,{MONDAY},",
            f"2,1,1,recount,10,,,,,{MONDAY},",
            f"0,1,1,sale,-3,,,,,{TUESDAY},",
            f"3,1,,,1,,,,,{MONDAY},",
            f"4,2,1,sale,-2,,,,,{MONDAY},",
            "5,2,1,receipt,50,,,,,,",
        ),
    ),
}


def normalize_rows(rows):
    def normalize_value(value):
        return (
            round(float(value), 9) + 0.0
            if type(value) in (int, float, Decimal)
            else value
        )

    return sorted(([normalize_value(value) for value in row] for row in rows), key=repr)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, tables, expected, row_filter="true", **options):
        folder = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        actual = (
            get_jobs()[job_name](spark, folder, **options).filter(row_filter).collect()
        )
        assert normalize_rows(actual) == normalize_rows(expected)

    return assert_job_output


def test_stable_customers_appear_in_every_top_ten(spark):
    top_tens = [
        [22, 1477, 929, 1116, 1691, 774, 1470, 1599, 965, 1722],
        [300, 22, 1477, 1527, 1470, 1691, 1784, 1722, 965, 21],
        [1527, 1581, 1558, 262, 22, 1470, 1113, 1301, 1116, 1814],
    ]
    ranks = [row for top_ten in top_tens for row in enumerate(top_ten, start=1)]
    result = loyalty.stable_loyal_customers(
        create_df(spark, "rank int, customer_id bigint", ranks)
    )
    assert sorted(result.filter("is_stable").collect()) == [
        (22, 3, 1, 5, True),
        (1470, 3, 5, 7, True),
    ]


def test_total_equal_to_iqr_bound_is_not_an_outlier(check):
    orders = table("id total", *enumerate([-21, 10, 10, 10, 15, 20, 20, 50, 51, None]))
    expected = [(0, None, -21, "low", -20), (8, None, 51, "high", 50)]
    check("order_total_outliers", {"erp_orders": orders}, expected)


def test_zero_sales_day_lowers_weekday_rank(check):
    daily_sales = [(1, MONDAY, 30), (2, TUESDAY, 20), (3, "2025-12-08", None)]
    orders = table(
        "channel id created_at total", *[("pos", *sale) for sale in daily_sales]
    )
    expected = [(0, 3, 3, 0), (1, 2, 1, 1), (2, 1, 2, -1)]
    check("weekday_rank_shift", {"erp_orders": orders}, expected, "dow <= 2")


def test_blank_files_do_not_cause_schema_drift(check):
    records = csv_records(
        ("t", "v"), ("t", "v", "1"), ("t", "v", " "), ("t", "v", "1.5")
    )
    expected = [
        ("t", 0, "v", "TEXT", "TEXT", False),
        ("t", 1, "v", "INTEGER", "INTEGER", True),
        ("t", 2, "v", "TEXT", "INTEGER", False),
        ("t", 3, "v", "NUMERIC", "NUMERIC", True),
    ]
    check("csv_schema_drift", {"erp_csv_records": records}, expected)


def test_key_discovery_ignores_duplicate_records_and_blank_foreign_keys(check):
    parent_file = ("p", "id", "1", " 1", "2")
    child_file = ("c", "p,code", "1,01", ",02", "1,03,x")
    expected = [
        ("p", "id", 2, 0, 2, True, []),
        ("c", "p", 3, 1, 1, False, ["p.id"]),
        ("c", "code", 3, 0, 3, True, []),
        ("empty", "id", 0, 0, 0, False, []),
    ]
    records = csv_records(parent_file, child_file, ("empty", "id"))
    check("discover_csv_keys", {"erp_csv_records": records}, expected)


def test_payment_reconciliation_classifies_discrepancies(check):
    totals = [None, 10, 10, 10, 10, 10, 0]
    orders = table(
        "status id total", *[("paid", *order) for order in enumerate(totals)]
    )
    payments = [(1, 2, 10, "Settled"), (2, 3, 10, "settled"), (2, 3, 4, "settled")]
    payments += [("", 4, 6, "settled")] * 2 + [
        (3, 5, 10, "settled"),
        (3, 5, "n/a", "settled"),
    ]
    lines = ["{},{},,,{},{},,,".format(*payment) for payment in payments]
    records = csv_records(("payments", "a,b,c,d,e,f,g,h,i", *lines))
    expected = [
        (0, "missing_total", 0, 0, None, 0, None),
        (1, "no_payment", 0, 0, 10, 0, 10),
        (2, "unsettled", 1, 0, 10, 0, 10),
        (3, "underpaid", 1, 1, 10, 4, 6),
        (4, "overpaid", 2, 2, 10, 12, -2),
    ]
    check(
        "order_payment_reconciliation",
        {"erp_orders": orders, "erp_csv_records": records},
        expected,
    )


@pytest.mark.parametrize(
    ("moment", "version", "update_id", "period"),
    [
        (datetime(2020, 1, 1), 1, 9, (None, datetime(2025, 12, 1), False)),
        (
            datetime(2025, 12, 1),
            2,
            None,
            (datetime(2025, 12, 1), datetime(2025, 12, 2), False),
        ),
        (datetime(2025, 12, 2), 3, 8, (datetime(2025, 12, 2), None, True)),
    ],
)
def test_order_history_returns_version_as_of_timestamp(
    check, moment, version, update_id, period
):
    updates = [(7, 1, TUESDAY), (8, 1, TUESDAY), (9, 1, None), (10, 2, "2026-01-01")]
    tables = {
        "erp_orders": table("id updated_at", (1, MONDAY)),
        "erp_order_updates": table("update_id order_id updated_at", *updates),
    }
    check(
        "order_history",
        tables,
        [(1, version, update_id, *[None] * 5, *period)],
        as_of=moment,
    )


@pytest.mark.parametrize(
    ("name", "model"),
    [
        ("recommendation_holdout", ("similar", 2, 1, 0.5)),
        ("learned_recommendation_hits", ("learned", 2, 2, 1)),
    ],
)
def test_holdout_excludes_repeat_and_cold_start_purchases(check, name, model):
    train_rows = [
        (customer, product, MONDAY)
        for customer, product in [(1, 1), (1, 2), (2, 1), (3, 3)]
    ]
    test_rows = [
        (*pair, "2026-01-01") for pair in [(2, 2), (3, 1), (1, 1), (1, 4), (4, 1)]
    ]
    purchases = [
        (n, *row) for n, row in enumerate([*train_rows, *test_rows, (1, 3, None)])
    ]
    tables = {
        "erp_products": table("id name", *enumerate("ABCD", start=1)),
        "erp_variants": table("id product_id", *[(n, n) for n in range(1, 5)]),
        "erp_orders": table("id customer_id _ created_at", *purchases),
        "erp_order_items": table("order_id _ product_variant_id", *purchases),
    }
    check(name, tables, [model, ("popular", 2, 2, 1)])

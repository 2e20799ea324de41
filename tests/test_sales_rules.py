"""Tests for sales business rules, using cases small enough to verify by hand."""

from datetime import date

import pytest

from tests.support.comparison import rows_of
from tests.support.tables import create_erp, create_df
from tillwise.operators import calendars, loyalty, measures, profiling, star

# (customer_id, status, total, category id of each order line)
LOYALTY_ORDERS = [
    (1, "paid", 100, [1, 1, 2]),
    (1, "paid", 300, [1]),
    (2, "paid", 200, [1, 2]),
    (3, "paid", 900, [1]),
    (4, "paid", 100, [1]),
    (4, "cancelled", 700, [2]),
    (5, "paid", 50, [1, 2]),
    (5, "paid", 150, []),
    (None, "paid", 999, [1, 2]),
]
POS_ORDERS = [
    ("pos", 100, "2024-01-01"),
    ("pos", 0, "2024-01-02"),
    ("pos", 50, "2024-01-15 23:59:59"),
    ("web", 999, "2024-01-22"),
    ("pos", 999, None),
]


def create_erp_from_orders(spark, orders):
    """Return orders and sales lines. Each category has one product and variant sharing its id."""
    erp = create_erp(
        spark,
        erp_orders=[
            {"id": n, "customer_id": customer, "status": status, "total": total}
            for n, (customer, status, total, _) in enumerate(orders)
        ],
        erp_order_items=[
            {"order_id": n, "product_variant_id": category, "quantity": 1}
            for n, order in enumerate(orders)
            for category in order[3]
        ],
        erp_variants=[{"id": n, "product_id": n} for n in (1, 2)],
        erp_products=[{"id": n, "category_id": n} for n in (1, 2)],
    )
    return erp.orders, star.build_sales_lines(erp)


def get_ranked_customer_ids(ranking):
    return [row.customer_id for row in ranking.sort("rank").collect()]


@pytest.fixture
def till_orders(spark):
    return create_df(
        spark,
        "channel string, total decimal(14,2), created_at timestamp_ntz",
        POS_ORDERS,
    )


def test_loyalty_averages_order_totals_and_filters_orders_and_lines_by_status(spark):
    orders, sales = create_erp_from_orders(spark, LOYALTY_ORDERS)
    assert get_ranked_customer_ids(loyalty.loyal_customers(orders, sales, 2)) == [
        4,
        1,
        2,
        5,
    ]
    assert get_ranked_customer_ids(
        loyalty.loyal_customers(orders, sales, 2, statuses=["paid"])
    ) == [1, 2, 5]
    scenarios = loyalty.loyalty_sensitivity(orders, sales, min_categories=2)
    assert get_ranked_customer_ids(scenarios.filter("scenario = 'paid'")) == [1, 2, 5]


def test_null_averages_rank_first_and_equal_averages_tie_exactly(spark):
    totals = {1: ["0.10"] * 3, 2: ["0.10"], 3: ["0.10"] * 3, 4: [None]}
    orders, sales = create_erp_from_orders(
        spark, [(c, "paid", t, [1]) for c in totals for t in totals[c]]
    )
    assert get_ranked_customer_ids(loyalty.loyal_customers(orders, sales, 1)) == [
        4,
        1,
        2,
        3,
    ]


def test_distinct_category_count_is_exact_for_boundary_ids(spark):
    category_ids = [None, -(2**63), -65, -64, -1, 0, 0, 31, 32, 63, 64, 127, 2**63 - 1]
    lines = [(1, category) for category in category_ids] + [(2, None)]
    sales = create_df(spark, "customer_id bigint, category_id bigint", lines)
    assert dict(rows_of(loyalty.category_diversity(sales))) == {1: 11, 2: 0}


def test_margin_uses_unit_price_rather_than_line_total(spark):
    amounts = {"quantity": 2, "unit_price": 10, "line_total": 19}
    erp = create_erp(
        spark,
        erp_orders=[{"id": 1, "total": 1}],
        erp_order_items=[{"order_id": 1, "product_variant_id": 1, **amounts}],
        erp_variants=[{"id": 1, "product_id": 1, "cost_price": 6}],
        erp_products=[{"id": 1}],
    )
    fact = star.build_fact_sales(erp)
    assert rows_of(fact.select("revenue", "cost", "margin")) == [(19, 12, 8)]
    assert rows_of(measures.sales_kpis(fact)) == [(1, 1, 0, 2, 19, 12, 8, 8 / 19)]


def test_dim_customers_prefers_primary_address_then_lowest_id(spark):
    primary_flags = [
        (1, False),
        (1, True),
        (2, None),
        (2, False),
        (3, True),
        (3, True),
        (9, True),
    ]
    erp = create_erp(
        spark,
        erp_customers=[{"id": n} for n in range(1, 5)],
        erp_addresses=[
            {
                "id": n,
                "customer_id": customer,
                "is_primary": is_primary,
                "city": f"City {n}",
            }
            for n, (customer, is_primary) in enumerate(primary_flags, start=1)
        ],
    )
    cities = star.build_dim_customers(erp.customers, erp.addresses).select(
        "customer_id", "city"
    )
    assert dict(rows_of(cities)) == {1: "City 2", 2: "City 4", 3: "City 5", 4: None}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_daily_sales_date_range_covers_all_channels_in_any_time_zone(
    till_orders, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    days = calendars.daily_sales(till_orders).collect()
    assert len(days) == 22
    assert {row.day.day: row.sales for row in days if not row.no_sale} == {
        1: 100,
        2: 0,
        15: 50,
    }


@pytest.mark.parametrize(("period", "n_rows"), [("day", 731), ("month", 25)])
def test_gaps_are_filled_across_dst_transitions(spark, configure, period, n_rows):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    series = create_df(
        spark, f"{period} date, n int", [("2017-06-01", 1), ("2019-06-01", 2)]
    )
    filled = dict(rows_of(calendars.fill_gaps(series, period)))
    assert len(filled) == n_rows
    assert {day: n for day, n in filled.items() if n} == {
        date(2017, 6, 1): 1,
        date(2019, 6, 1): 2,
    }


def test_weekday_average_uses_date_range_of_selected_channel(till_orders):
    averages = {
        row[0]: row[1:] for row in rows_of(calendars.weekday_average(till_orders))
    }
    assert averages == {dow: (2, 2, 0.0, None) for dow in range(7)} | {
        1: (3, 1, 50.0, 75.0)
    }


def test_dim_calendar_accepts_custom_labels(till_orders):
    calendar = calendars.dim_calendar(
        till_orders, list("UMTWRFS"), list("123456789ABC")
    )
    assert calendar.sort("day").first()[5:] == (1, "M", "1", False)


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        (
            [10, 20, 30, 100, None],
            (4, 10, 17.5, 25, 47.5, 97.9, 100, 40, 40.824829, 1.020621),
        ),
        ([7], (1, 7, 7, 7, 7, 7, 7, 7, None, None)),
        ([-1, 0, 0, 1], (4, -1, -0.25, 0, 0.25, 0.97, 1, 0, 0.816497, None)),
    ],
)
def test_distribution_interpolates_percentiles(spark, totals, expected):
    totals_df = create_df(spark, "total decimal(14,2)", [(total,) for total in totals])
    assert rows_of(profiling.compute_value_distribution(totals_df, "total")) == [
        pytest.approx(expected)
    ]


def test_percentages_round_half_away_from_zero(spark):
    statuses = create_df(spark, "status string", [("draft",)] + [(None,)] * 15)
    frequencies = profiling.compute_value_frequencies(statuses, "status")
    assert [str(row.pct) for row in frequencies.collect()] == ["93.8", "6.3"]

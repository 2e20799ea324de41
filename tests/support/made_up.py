"""Small synthetic ERP tables with the data quality issues that production data may have.

Any non-id column may be null, any foreign key may be orphaned, and rows may be duplicated. Low
cardinality makes ties common. Keys are skewed: one customer, variant and address owner account for
a third of the rows. All names, phone and tax numbers and malformed CSV records are synthetic.
"""

import random

from tests.support.tables import csv_field

N_CUSTOMERS = 60
N_PRODUCTS = 70
N_VARIANTS = 90
N_ORDERS = 500
N_CATEGORIES = 18

# Sample values for type inference. The last columns each rule out one narrower type.
SAMPLE_VALUES_BY_COLUMN = {
    "flag": ["true", "FALSE", " True\t", None],
    "count": ["0", "7", "2147483647", "\N{NO-BREAK SPACE}12 ", None],
    "big": ["1", "2147483648", "9999999999"],
    "amount": ["1", "-007", "1_000.5", ".125", "5.", "+3"],
    "wide": ["1." + "0" * 30, "-" + "9" * 12],
    "float": ["1", "1e3", "-NaN", "+Infinity", "1_0E-1_0", "inf"],
    "day": ["2024-02-29", "2024-1-5", None],
    "moment": ["2024-01-05", "2024-1-5 9:3:0", "0001-01-01 00:00:00"],
    "blank": [None, "", "  "],
    "code": ["12"] * 40 + ["007", "12345678901"],
    "almost_day": ["2024-01-05"] * 40
    + ["2023-02-29", "2024-01-05 24:00:00", "0000-01-01"],
    "note": ["a,b", 'say "hi"', "two\nlines", "back\\slash", "N/A", "1__0", "1d", "y"],
}
PAYMENT_SAMPLE_VALUES = {
    "id": ["1", "+2", " 003 ", None] * 6 + ["9223372036854775808", "1.0"],
    "order_id": ["3000000001", "-4"] * 12 + ["", "1_000"],
    "method": ["card", "voucher, gift", "", None, " NULL "],
    "installments": ["1", "12"] * 12 + ["2147483648", "\N{FULLWIDTH DIGIT TWO}"],
    "amount": ["10.005", "-10.005", "7", ".5", "5."] * 6
    + ["1e3", "NaN", "999999999999.995"],
    "status": ["settled", "two\nlines"],
    "paid_at": ["2024-02-29 10:00:00", None] * 12
    + ["2023-02-29 10:00:00", "2024-1-5 10:00:00"],
    "created_at": [" 2024-01-05 23:59:59"] * 24 + ["2024-01-05", "2024-01-05T10:00:00"],
    "updated_at": ["2024-01-05 00:00:00"] * 24 + [" "],
}
RETURN_SAMPLE_VALUES = {
    "id": [*range(90), None, "x"],
    "return_id": ["1", "n/a"],
    "order_item_id": [*range(0, 3100, 40), None],
    "quantity": ["1", "2.0005", "-1", None, "1e3"],
    "action": ["refund", "refund", "Refund", "exchange", None],
    "exchange_variant_id": [None],
    "unit_refund_amount": ["4.995", "10", None, "free"],
}
MOVEMENT_SAMPLE_VALUES = {
    "id": [*range(250), None],
    "product_variant_id": [*range(1, 9), 999, None],
    "location_id": [1, 2, None],
    "movement_type": ["opening", "recount", "Recount", "sale", "sale", "sale", None],
    "quantity": ["5", "-2.5", "0"] * 5 + [None, "NaN"],
    **dict.fromkeys(
        ["reference_table", "reference_id", "employee_id", "notes"], [None]
    ),
    "occurred_at": ["2025-01-01 10:00:00", "2025-01-02 10:00:00"] * 9 + [None],
    "created_at": [None] * 19 + ["never"],
}


def _generate_csv_records(rng: random.Random) -> list[dict]:
    def generate_record(values_by_column: dict[str, list]) -> str:
        fields = [csv_field(rng.choice(values)) for values in values_by_column.values()]
        return ",".join(rng.choice([fields] * 18 + [fields[:-2], [*fields, "surplus"]]))

    file_specs = [("select", SAMPLE_VALUES_BY_COLUMN, n) for n in (0, 3, 8, 40, 0, 120)]
    file_specs += [("payments", PAYMENT_SAMPLE_VALUES, n) for n in (150, 150)]
    file_specs += [("order", {"from": [], "a.b `c`": []}, 0)]
    file_specs += [
        ("late", {"id": ["1"], "x": [x], "y": ["1"]}, n)
        for x, n in ((None, 1000), ("5", 9))
    ]
    file_specs += [
        ("return_items", RETURN_SAMPLE_VALUES, 150),
        ("stock_movements", MOVEMENT_SAMPLE_VALUES, 300),
    ]
    records = []
    for file_id, (table, values_by_column, n_records) in enumerate(file_specs):
        first_column, *other_columns = values_by_column
        header = ",".join(
            [f'" {first_column}"', *[f"{name} " for name in other_columns]]
        )
        csv_texts = [
            header,
            *[generate_record(values_by_column) for _ in range(n_records)],
        ]
        for line_no, text in enumerate(csv_texts, start=1):
            records.append(
                {"record_id": len(records), "table_name": table, "file_id": file_id}
                | {"line_no": line_no, "csv_text": text}
            )
    return rng.sample(records, len(records))

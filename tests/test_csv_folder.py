"""Tests for reading folders of CSV files. The edge-case records are synthetic."""

import csv
import io
import random

import pytest

from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import csv_field, write_files
from tillwise.plans.exports import scan_csv_exports


def generate_edge_case_records(seed, n_records):
    rng = random.Random(seed)

    def generate_field():
        text = "".join(
            rng.choices(["a", "é", " ", ",", '"', "\n", "\\"], k=rng.randrange(6))
        )
        return rng.choice(
            [csv_field(text), csv_field(text), "", 'pipe 5"', '2" by 4" board']
        )

    return [
        "a,b,c",
        *[
            ",".join([str(i), generate_field(), generate_field()])
            for i in range(n_records)
        ],
    ]


def split_records_reference(text):
    """Return ``(line_no, record)`` pairs via a state machine. Unterminated records stay split by line."""
    records, pending, state = [], [], "start"
    for line_no, line in enumerate(text.removesuffix("\n").split("\n"), start=1):
        for character in line:
            if state == "quoted":
                state = "closed" if character == '"' else state
            elif character == '"':
                state = "bare" if state == "bare" else "quoted"
            else:
                state = "start" if character == "," else "bare"
        pending.append((line_no, line))
        if state != "quoted":
            records.append((pending[0][0], "\n".join(line for _, line in pending)))
            pending, state = [], "start"
    return records + pending


def test_parsed_fields_match_stdlib_csv_reader(spark, tmp_path):
    long_note = csv_field('a "long", note\n' * 20_000)
    text = "\n".join(
        [
            *generate_edge_case_records(3, 300),
            "short",
            "1,2,3,4",
            f"1,{long_note},3",
            " ",
        ]
    )
    write_files(tmp_path, {"notes.csv": text})
    original_limit = csv.field_size_limit(10**6)
    header, *records = csv.reader(io.StringIO(text, newline=""))
    csv.field_size_limit(original_limit)

    expected = [
        ("notes", "notes.csv", header, (fields + ["", ""])[:3]) for fields in records
    ]
    assert_same_rows(rows_of(scan_csv_exports(spark, str(tmp_path))), expected)

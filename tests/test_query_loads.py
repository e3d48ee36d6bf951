"""Tests for loads from join, window and aggregate queries, using hand-computed results for synthetic contracts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellframe.jobs import query_loads
from tests.comparing import sort_rows, rows

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 30)
PAID = datetime(2024, 7, 1)
MONEY = pa.decimal128(12, 2)

# Record 4 corrects record 3 and is duplicated. Record 8 has a null tax_id, so it has no row key.
FEED_COLUMNS = (
    "record_id",
    "tax_id",
    "account_id",
    "ref_date",
    "segment_code",
    "cluster_code",
)
FEED = [
    (1, "a", 1, APRIL, "1", "x"),
    (2, "a", 1, MAY, "2", "x"),
    (3, "a", 1, JUNE, "2", "x"),
    (4, "a", 1, JUNE, "3", "x"),
    (4, "a", 1, JUNE, "3", "x"),
    (5, "a", 2, MAY, "2", "y"),
    (6, "a", 2, JUNE, None, None),
    (7, "b", 3, JUNE, "2", "x"),
    (8, None, 4, JUNE, "2", "x"),
    (9, "b", 3, None, "9", "x"),
]
# Invoice 13 is duplicated and has the same due date as invoice 12.
INVOICE_COLUMNS = ("invoice_id", "account_id", "due_on", "amount", "paid_at")
INVOICES = [
    (10, 1, date(2024, 4, 10), Decimal("1.00"), PAID),
    (11, 1, MAY, Decimal("20.00"), PAID),
    (12, 1, date(2024, 7, 10), None, None),
    (13, 1, date(2024, 7, 10), Decimal("300.50"), None),
    (13, 1, date(2024, 7, 10), Decimal("300.50"), None),
    (14, 2, date(2024, 7, 10), Decimal("7.00"), None),
    (15, 2, None, Decimal("-2.00"), None),
    (16, None, MAY, Decimal("9.00"), None),
]
ACCOUNT_COLUMNS = ("account_id", "holder", "balance")
ACCOUNTS = [
    (1, "First", Decimal("100.00")),
    (3, " Third", None),
    (5, None, Decimal("0.00")),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("contracts")
    for name, columns, records in (
        (
            "segment_feed",
            (*FEED_COLUMNS, "origin", "operator_code"),
            [(*record, "M", "0") for record in FEED],
        ),
        ("invoices", INVOICE_COLUMNS, INVOICES),
        ("accounts", ACCOUNT_COLUMNS, ACCOUNTS),
    ):
        types = (
            MONEY if column in ("amount", "balance") else None for column in columns
        )
        pq.write_table(
            pa.table(list(map(pa.array, zip(*records), types)), columns),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_customer_view_keeps_contracts_without_account_or_debt(spark, data_dir):
    assert rows(query_loads.load_joined_source(spark, data_dir)) == [
        ("M|a|0|1", "3", "First", "100.00", "2", "300.50"),
        ("M|a|0|2", None, None, None, "2", "5.00"),
        ("M|b|0|3", "2", " Third", None, "0", "0.00"),
    ]


def test_rollup_counts_distinct_values_at_each_level(spark, data_dir):
    counts_by_key = {
        "*|*|*": "9 4 2",
        "2024-04-30|*|*": "1 1 1",
        "2024-04-30|1|*": "1 1 1",
        "2024-04-30|1|x": "1 1 1",
        "2024-05-31|*|*": "2 2 1",
        "2024-05-31|2|*": "2 2 1",
        "2024-05-31|2|x": "1 1 1",
        "2024-05-31|2|y": "1 1 1",
        "2024-06-30|*|*": "5 4 2",
        "2024-06-30|2|*": "3 3 2",
        "2024-06-30|2|x": "3 3 2",
        "2024-06-30|3|*": "1 1 1",
        "2024-06-30|3|x": "1 1 1",
        "2024-06-30|?|*": "1 1 1",
        "2024-06-30|?|?": "1 1 1",
        "?|*|*": "1 1 1",
        "?|9|*": "1 1 1",
        "?|9|x": "1 1 1",
    }
    expected = sort_rows(
        (rowkey, *counts.split()) for rowkey, counts in counts_by_key.items()
    )
    assert rows(query_loads.load_rollup_source(spark, data_dir)) == expected


def test_running_totals_include_invoices_excluded_from_load(spark, data_dir):
    assert rows(query_loads.load_window_source(spark, data_dir)) == [
        ("1|1", "13", "2024-07-10", "321.50", "0"),
        ("1|2", "12", "2024-07-10", "21.00", "40"),
        ("1|3", "11", "2024-05-31", "21.00", "51"),
        ("2|1", "14", "2024-07-10", "7.00", None),
    ]


def test_segment_movements_use_all_records_in_last_two_snapshots(spark, data_dir):
    movements_df = query_loads.load_set_difference_source(spark, data_dir)
    assert rows(movements_df) == [
        ("M|a|0|1", "stayed"),
        ("M|a|0|2", "left"),
        ("M|b|0|3", "entered"),
    ]


def test_asof_join_uses_last_known_segment_at_invoice_due_date(spark, data_dir):
    assert rows(query_loads.load_asof_source(spark, data_dir)) == [
        ("10", "1.00", "", ""),
        ("11", "20.00", "2", "2024-05-31"),
        ("12", "", "3", "2024-06-30"),
        ("13", "300.50", "3", "2024-06-30"),
        ("14", "7.00", "2", "2024-05-31"),
        ("15", "-2.00", "", ""),
        ("16", "9.00", "", ""),
    ]


def test_statements_pivot_billed_months_into_columns(spark, data_dir):
    statements = {
        "1": {"holder": "First", "debt_band": "high", "segment_code": "3"}
        | {"billed_04": "1.00", "billed_05": "20.00", "billed_07": "300.50"},
        "3": {"holder": " Third", "segment_code": "2"},
        "5": {"debt_band": "none"},
    }
    cells_df = query_loads.load_any_sql_source(spark, data_dir).select(
        "rowkey", "qualifier", "value"
    )
    assert rows(cells_df) == sort_rows(
        (rowkey, *cell) for rowkey, row in statements.items() for cell in row.items()
    )

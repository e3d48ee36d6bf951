"""Generate a small test warehouse in which nearly every value is an edge case. All data is synthetic, and the
malformed keys, numbers, JSON and CSV lines are intentional."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cellframe.jobs.warehouse import CUTOFF, LOAD_TS, SCHEMAS

OTHER_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "lineitem": """l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_returnflag STRING,
        l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
}

HOT_KEY = "A|0|0|0"
KEYS = [
    *(
        f"{origin}|{tax_id}|1|{account}"
        for origin in "AB"
        for tax_id in ("1", "2", "1|x")
        for account in (1, 2, 10)
    ),
    *(
        "10",
        "10|1",
        "1|2",
        "2",
        "Z",
        "a",
        "é",
        "～",
        "\U0001f600",
        "\U0010ffff",
        " ",
        "a|1|1|1",
        "A|1|1|1 ",
    ),
    *(
        "A|%|1|1",
        "A|_|1|1",
        "A||",
        "||",
        "it's",
        'say "x"',
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "nul\0",
    ),
]
TEXTS = [
    "",
    " ",
    "1",
    "2",
    "2 ",
    "02",
    "9",
    "10",
    "*",
    "?",
    "x|y",
    "São",
    "～",
    "\U0001f600",
    "a\r\nb",
    "null",
]
PARSED_TEXTS = [
    *(
        "",
        "7",
        "007",
        "-7",
        "+7",
        " 7",
        "7\n",
        "٧",
        "999999999",
        "1000000000",
        "1.5",
        "1.50",
        "1.505",
        "1.",
        ".5",
    ),
    *(
        "-9999999999.99",
        "12345678901",
        "1e3",
        "NaN",
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
    ),
    *("0001-01-01", "1582-10-10", "9999-12-31", "2024-01-01 ", "2024-01-01T00:00:00"),
]
CELL_TIMES = [
    *(
        -1,
        0,
        1704067199999,
        1704067200000,
        1710129600000,
        1711929599999,
        1711929600000,
        CUTOFF - 1,
        CUTOFF,
    ),
    *(
        1717199999999,
        1717200000000,
        1719791999999,
        1719792000000,
        LOAD_TS,
        LOAD_TS + 1,
        1750000000000,
    ),
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999500),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 13, 23, 59, 59, 999999),
    datetime(2024, 6, 1, 0, 0, 0, 500),
    datetime(2024, 7, 5, 12, 0, 0, 120000),
    datetime(2024, 7, 12),
]
DATES = [date(2024, 1, 31), date(2024, 4, 30), date(2024, 5, 31), date(2024, 6, 30)]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "-0.01", "9.50", "10.00", "9999999999.99")
]
DOUBLES = [
    0.0,
    -0.0,
    23.0,
    0.001,
    0.00099,
    9999999.5,
    1e7,
    2.5e-4,
    2e23,
    0.1 + 0.2,
    float("nan"),
    float("-inf"),
]
ATTRS = [
    *(
        "",
        "{}",
        "[]",
        '[{"a": 1}]',
        "7",
        "null",
        '{"a": "x',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": 01}',
    ),
    '{"a": 1, "A": true, "a.b": "1.5", "": "", "f": 1.5, "e": 1e2, "n": null, "o": {"p": 1}, "l": [1]}',
    ' {"a": 1, "a": -2, "b": "x", "b": null, "q": "say \\"3\\" \\u00e9\\n", "t": "true", "#": "#"} ',
]
CSV_FILES = {
    1: [
        "rowkey,phone,note,Phone",
        'k1,007," a, \\"b\\" ",x',
        "k1,008",
        "k1,008",
        "",
        "   ",
        ",1,no key",
        '"",1,empty key',
        ' ,"",a key of one space',
        'k2,1,"never closed, so far',
        "k3,1,2,3,4,5",
        "rowkey,phone,note,Phone",
        "#k4,é,\U0001f600",
        ",,",
    ],
    2: ['note,"rowkey",credit_limit,a.b,value', "later,k1,1.50,dot,v", "only a note"],
    3: ["rowkey,phone"],
    7: ["phone,segment_code", "1,2"],
    10: ["rowkey,RowKey,phone", "k1,other,006"],
}
RUNS = [
    (
        5,
        datetime(2024, 7, 2, 23, 59, 59, 999999),
        "segments",
        "EXPURGO|0100",
        True,
        None,
    ),
    (2, datetime(2024, 7, 3), "Segments", None, None, "e"),
    (3, datetime(2024, 7, 3), "segments", "Append", False, "d"),
    (4, datetime(2024, 7, 4), "a:b c", "expurgo|9999", True, ""),
    (1, datetime(2024, 7, 5), "Segments", "truncate", True, "D"),
    (6, datetime(2024, 7, 6), "segments", " append", True, None),
    (7, datetime(2024, 7, 6), "never", "expurgo|10000", True, None),
    (8, datetime(2024, 7, 7), "a:b c", "expurgo|0", False, None),
]
SPLIT_KEYS = ["", "2", "A|", "A|1|1|1", "B|curl", "B|token'\\${x}", "a", "～"]


def write_warehouse(output_dir: Path, empty: bool = False) -> str:
    """Write the tables as Parquet, with no rows if ``empty``. Requires an active Spark session to parse the schemas."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = to_arrow_schema(DataType.fromDDL((SCHEMAS | OTHER_SCHEMAS)[name]))
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def nullable(values):
        return None if rng.random() < 0.15 else pick(values)

    def make_key():
        return HOT_KEY if rng.random() < 0.33 else pick(KEYS)

    def make_dirty_key():
        return nullable(
            [make_key(), make_key(), make_key(), make_key(), "", "new", "A|1|", "A"]
        )

    def add_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 10
        return rng.sample(all_rows, len(all_rows))

    def make_cell(rowkey):
        qualifier = pick(
            [
                "phone",
                "phone",
                "segment_code",
                "credit_limit",
                "ref_date",
                "cluster_code",
                "Phone",
                "",
            ]
        )
        value = pick(
            PARSED_TEXTS if qualifier in ("credit_limit", "ref_date") else TEXTS
        )
        is_recent = len(rowkey) % 2 and rowkey != HOT_KEY
        return (
            rowkey,
            pick("dddddDu"),
            qualifier,
            value,
            pick([-1, *CELL_TIMES[8:]] if is_recent else CELL_TIMES),
        )

    def make_feed_row(record_id):
        fields = (
            pick("AB"),
            nullable(["1", "2", "1|x", "", "000"]),
            pick(["1", "1", "x|1"]),
            nullable([-3, *range(12)]),
        )
        code = nullable(["2", "2", *TEXTS[2:]] if record_id % 2 else ["2"])
        texts = nullable(TEXTS), nullable(TEXTS), nullable(TEXTS)
        return (
            record_id,
            *fields,
            nullable(TEXTS),
            code,
            nullable(TEXTS),
            nullable(DATES),
            *texts,
        )

    def make_update(update_id):
        values = (
            nullable(TEXTS),
            nullable(["", "1", "2"]),
            nullable(TEXTS),
            nullable(AMOUNTS),
            nullable(TEXTS),
        )
        return (
            update_id,
            rng.randint(1, 7),
            nullable(TIMESTAMPS),
            make_dirty_key(),
            *values,
        )

    def make_account(account_id):
        scalars = (
            nullable(TEXTS),
            nullable([True, False]),
            nullable(DATES),
            nullable([0, -1, 3]),
            nullable(AMOUNTS),
        )
        address = nullable([{"city": nullable(TEXTS), "zone": nullable([0, -4])}])
        nested = (
            nullable([b"", b"\x00\xff"]),
            nullable([[], [None, "tv", "tv", ""]]),
            address,
        )
        double = DOUBLES[account_id % len(DOUBLES)]
        attrs = ATTRS[account_id % len(ATTRS)]
        return (
            account_id,
            *scalars,
            double,
            nullable(TIMESTAMPS),
            *nested,
            attrs,
            nullable([0, 1, 2]),
        )

    def make_invoice(invoice_id):
        return (
            invoice_id,
            nullable([0, 0, 0, 1, 2, 3, 99]),
            nullable(DATES),
            nullable(AMOUNTS),
            pick([None, TIMESTAMPS[2]]),
        )

    def make_line_item():
        numbers = (
            pick([1, 2, 10]),
            nullable([9, 10]),
            nullable([9, 10]),
            nullable([1, 2]),
        )
        return *numbers, nullable(["", "R"]), nullable("FO"), nullable(TIMESTAMPS)

    parse_cases = [
        (f"parsed {n}", "d", qualifier, text, CUTOFF)
        for n, text in enumerate(PARSED_TEXTS)
        for qualifier in ("segment_code", "credit_limit", "ref_date")
    ]
    # Accounts 100 to 130 form one long chain, linked alternately by taxpayer ID and phone number.
    chain = [
        (
            1000 + n,
            "C",
            f"t{n // 2}",
            "1",
            100 + n * 7 % 31,
            f"p{(n + 1) // 2}",
            *[None] * 6,
        )
        for n in range(31)
    ]
    key_changes = [
        *zip(KEYS[:9], KEYS[1:10]),
        ("a", "a"),
        ("Z", "2"),
        ("2", "Z"),
        ("10", "Z"),
        (HOT_KEY, KEYS[3]),
    ]
    key_changes += [
        ("é", "new"),
        ("é", KEYS[9]),
        ("é", ""),
        (None, "x"),
        ("", "x"),
        (" ", None),
    ]
    lookup_types = ["get", "prefix", "range", "get", "prefix", "range", "GET"]
    return {
        "stored_cells": add_duplicates(
            [make_cell(make_key()) for _ in range(500)] + [make_cell("")] + parse_cases
        ),
        "segment_feed": add_duplicates([make_feed_row(n) for n in range(200)] + chain),
        "contract_updates": add_duplicates([make_update(n) for n in range(250)]),
        "csv_lines": [
            (file, n, line)
            for file, lines in CSV_FILES.items()
            for n, line in enumerate(lines, 1)
        ][::-1],
        "delete_requests": add_duplicates(
            [
                (n, make_dirty_key(), pick(TIMESTAMPS), nullable(["erasure", "x"]))
                for n in range(16)
            ]
        ),
        "lookups": [
            (
                n,
                pick(lookup_types),
                make_dirty_key(),
                make_dirty_key(),
                pick(TIMESTAMPS),
            )
            for n in range(200)
        ],
        "key_changes": [
            (n, old, new, nullable(TIMESTAMPS))
            for n, (old, new) in enumerate(key_changes)
        ],
        "accounts": [
            make_account(account_id) for account_id in range(-3, 30) if account_id != 2
        ],
        "invoices": add_duplicates([make_invoice(n) for n in range(80)]),
        "load_runs": RUNS,
        "split_points": [
            (split_key, pick(DATES)) for split_key in reversed(SPLIT_KEYS)
        ],
        "documents": [
            (n, nullable([*TEXTS, "long\n" * 50_000]), nullable(TEXTS), nullable(TEXTS))
            for n in range(20)
        ],
        "labels": [(n, nullable([0, 1]), nullable([0, 1])) for n in range(10, 25)],
        "lineitem": [make_line_item() for _ in range(60)],
        "replica_cells": add_duplicates([make_cell(make_key()) for _ in range(200)]),
        "counter_increments": add_duplicates(
            [
                (
                    n,
                    make_dirty_key(),
                    nullable(["", "phone", "calls"]),
                    nullable([0, -7, 7, 2**62]),
                )
                for n in range(200)
            ]
        ),
    }

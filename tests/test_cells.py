from __future__ import annotations

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellframe.model import TableName, WritePath
from cellframe.operators.cells import encode_cells, to_cells
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.nested import json_cells, nested_cells
from cellframe.operators.rows import to_rows
from tests.comparing import sort_rows, rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def values(source_df, path, **mapping_kwargs) -> dict[tuple[str, str], str]:
    cells_df = to_cells(
        source_df, ColumnMapping(source_df.schema, **mapping_kwargs), path, ts=1
    )
    return {
        (rowkey, qualifier): value for rowkey, _, qualifier, value, _ in rows(cells_df)
    }


def test_bulk_deduplicates_per_row_and_upsert_per_column(frame):
    source_df = frame(
        [("k", 9, "x", "y"), ("k", 10, "z", None)],
        "rowkey STRING, seq INT, a STRING, b STRING",
    )
    bulk, upsert = (
        values(source_df, path, order_by=["seq"])
        for path in (WritePath.BULK, WritePath.UPSERT)
    )
    assert bulk == {
        ("k", "rowkey"): "k",
        ("k", "seq"): "10",
        ("k", "a"): "z",
        ("k", "b"): "",
    }
    assert upsert == {("k", "seq"): "10", ("k", "a"): "z", ("k", "b"): "y"}


def test_any_column_name_is_a_valid_qualifier(frame):
    names = [
        "id",
        "value",
        "ts",
        "rowkey",
        "a.b",
        "`",
        "it's",
        "Name",
        "name",
        "value_0",
        "source_rows",
        "${x}",
    ]
    source_df = frame(
        [tuple(range(len(names)))], ", ".join(f"c{n} INT" for n in range(len(names)))
    ).toDF(*names)
    assert values(source_df, WritePath.BULK, key="id") == {
        ("0", name): str(n) for n, name in enumerate(names)
    }


def test_key_only_rows_yield_one_cell_in_bulk_and_none_in_upsert(frame):
    source_df = frame([("k",), ("k",)], "rowkey STRING")
    assert values(source_df, WritePath.BULK) == {("k", "rowkey"): "k"}
    assert values(source_df, WritePath.UPSERT) == {}


@pytest.mark.parametrize("path", WritePath)
def test_deduplication_is_independent_of_partitioning_and_row_order(frame, path):
    rng = random.Random(3)
    data = [
        (f"k{rng.randint(0, 5)}", *rng.choices([None, "", "9", "10"], k=2))
        for _ in range(200)
    ]
    schema = "rowkey STRING, a STRING, b STRING"
    assert values(frame(data, schema).coalesce(1), path) == values(
        frame(data[::-1], schema).repartition(7), path
    )


@few_examples
@given(
    st.dictionaries(
        st.text(min_size=1), st.tuples(st.text(), st.none() | st.text()), max_size=20
    )
)
def test_rows_round_trip_through_cells(frame, data):
    expected = [(key, *row) for key, row in data.items()]
    source_df = frame(expected, "rowkey STRING, a STRING, b STRING")
    cells_df = to_cells(
        source_df, ColumnMapping(source_df.schema), WritePath.UPSERT, ts=1
    )
    assert rows(to_rows(cells_df, "d", ["a", "b"])) == sort_rows(expected)


def test_mapping_json_escapes_column_names(frame):
    source_df = frame([], "a STRING, b INT, c INT").toDF("id", 'say "x"', "seq")
    mapping = ColumnMapping(source_df.schema, key="id", family="e", unstored=["seq"])
    assert json.loads(mapping.to_json(TableName("ns", "t"))) == {
        "table": {"namespace": "ns", "name": "t"},
        "rowkey": "id",
        "columns": {
            "id": {"cf": "rowkey", "col": "id", "type": "string"},
            'say "x"': {"cf": "e", "col": 'say "x"', "type": "string"},
        },
    }


def test_cells_encode_as_utf8(frame):
    encoded_df = encode_cells(frame([("k", "d", "", "São", 1)]))
    assert rows(encoded_df) == [(b"k", b"d", b"", bytes.fromhex("53C3A36F"), 1)]


def test_flattens_nested_values_at_any_depth(spark):
    source_df = spark.sql("""SELECT 1 AS id, named_struct(
        'tags', array(array('a', NULL, 'c'), NULL),
        'sizes', map(7, named_struct('w', 2E23)), 'none', INT(NULL)) AS x""")
    flattened = rows(
        nested_cells(source_df, "id", ["x"], "d", 5).select("qualifier", "value")
    )
    assert flattened == [
        ("x.sizes.7.w", "2.0E23"),
        ("x.tags.0.0", "a"),
        ("x.tags.0.2", "c"),
    ]


def test_json_members_match_a_strict_parser(frame):
    # Generate synthetic documents and deliberately corrupt about half with a random edit.
    rng = random.Random(5)
    names = ['"a"', '"A"', '"a.b"', '""', '"end"', '"\\u0061"', '"#"']
    scalars = [
        '"x"',
        '"1.5"',
        '""',
        '"q\\"1\\\\"',
        "true",
        "false",
        "null",
        "0",
        "-0",
        "-12",
        "9" * 45,
        "1.0",
        "1e2",
    ]
    texts = []
    for _ in range(6000):
        members = (
            f"{rng.choice(names)}: {rng.choice([*scalars, '[1, 2]', '{"a": 1}'])}"
            for _ in range(4)
        )
        text = "{" + ", ".join(members) + "}"
        if rng.random() < 0.5:
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],:01-.e \tx', "},{", "]"])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    source_df = frame(list(enumerate(texts)), "id INT, attrs STRING")
    expected = [
        (str(n), *member)
        for n, text in enumerate(texts)
        for member in _scalar_members(text)
    ]
    assert rows(
        json_cells(source_df, "id", "attrs", "d", 1).select(
            "rowkey", "qualifier", "value"
        )
    ) == sort_rows(expected)


def _scalar_members(text: str) -> list[tuple[str, str]]:
    try:
        parsed = json.loads(text, parse_int=str)
    except ValueError:
        return []
    members = parsed.items() if isinstance(parsed, dict) else []
    return [
        (name, json.dumps(v) if isinstance(v, bool) else v)
        for name, v in members
        if isinstance(v, (str, bool))
    ]

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cellframe import ColumnMapping, LoadSettings, TableName, ingest
from cellframe.cli import main
from cellframe.jobs.values import connector_write
from cellframe.plans.file_loads import upsert_csv
from cellframe.sources.csv_files import FILE_COLUMN, read_csv_files, write_csv_files
from cellframe.sources.local import collect_bounded
from cellframe.storage.connector import write_to_connector
from tests.comparing import sort_rows, rows
from tests.large_paths import session_settings


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'rowkey,a,b,a\n001,,"",surplus\n002, x ,"p, \\"q\\""\n'
    )
    (tmp_path / "two words.csv").write_bytes(
        "\ufeffb,rowkey\r\nSão,003\r\n\r\nonly b\r\n".encode()
    )
    (tmp_path / "header only.csv").write_text("c\n")
    csv_source = read_csv_files(spark, [str(tmp_path)])
    assert rows(csv_source.columns(["rowkey", "a", "b", "c"]).drop("file")) == [
        (None, None, "only b", None),
        ("001", None, None, None),
        ("002", " x ", 'p, "q"', None),
        ("003", None, "São", None),
    ]
    assert csv_source.files.count() == 3


def test_csv_reader_handles_backslashes_unclosed_quotes_and_tabs(spark, tmp_path):
    # These lines are intentionally malformed.
    lines = [
        "k,note",
        'k8,"',
        r'k1,"C:\\dir\x"',
        'k5,"open \\',
        "\t",
        "  ",
        'k9,"' + 'a\\"' * 50_000,
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    parsed_df = (
        read_csv_files(spark, [str(tmp_path)]).columns(["k", "note"]).drop("file")
    )
    assert rows(parsed_df) == [
        ("\t", None),
        ("k1", r"C:\\dir\x"),
        ("k5", "open \\"),
        ("k8", None),
        ("k9", 'a"' * 50_000),
    ]


def test_csv_headers_allow_arbitrary_column_names_and_counts(spark, tmp_path, new_name):
    headers = [
        [f"c{file_index}_{n}" for n in range(100)] + [FILE_COLUMN]
        for file_index in range(21)
    ]
    for file_index, header in enumerate(headers):
        (tmp_path / f"{file_index:02}.csv").write_text(
            f"rowkey,{','.join(header)}\nk{f',{file_index}' * len(header)}\n"
        )
    table = upsert_csv(
        read_csv_files(spark, [str(tmp_path)]), LoadSettings(new_name(), path="upsert")
    )
    expected = {
        name: str(file_index)
        for file_index, header in enumerate(headers)
        for name in header
    }
    assert dict(table.versions().select("qualifier", "value").collect()) == expected


def test_csv_load_prints_row_count_mapping_and_preview(
    spark, tmp_path, new_table, capsys
):
    (tmp_path / "one.csv").write_text("rowkey,a\nk,1\n\nk,2\n")
    (tmp_path / "two.csv").write_text("b,rowkey\nno key\n")
    upsert_csv(
        read_csv_files(spark, [str(tmp_path)]),
        LoadSettings(new_table().name, path="upsert"),
    )
    count, mapping, header, *preview_lines = capsys.readouterr().err.splitlines()[-6:]
    assert (count, header) == (
        "source rows: 3",
        "'rowkey' | 'a' | 'b'",
    ) and '"col": "b"' in mapping
    assert sorted(preview_lines) == [
        "'k' | '1' | None",
        "'k' | '2' | None",
        "None | None | 'no key'",
    ]


def test_load_writes_through_connector_and_validates_before_modifying_table(
    spark, new_name, tmp_path
):
    name = new_name().name
    source = "SELECT * FROM VALUES ('b', 1), ('a', NULL), ('b', 1) AS t(rowkey, n)"
    ingest(spark, "SELECT 'old' AS rowkey, 0 AS n", name, output_format="orc")
    assert (
        main(
            [
                "--source",
                source,
                "--table",
                name,
                "--format",
                "orc",
                "--ingestion",
                "truncate",
            ]
        )
        == 0
    )
    for query, settings in [
        ("SELECT '' AS rowkey, 1 AS n", {"ingestion": "truncate"}),
        ("SELECT 'k' AS rowkey, 1 AS other", {"ingestion": "truncate"}),
        (source, {"ingestion": "expurgo|1"}),
        (source, {"ingestion": "truncate", "output_options": {"path": str(tmp_path)}}),
    ]:
        with pytest.raises(ValueError):
            ingest(spark, query, name, output_format="orc", **settings)
    assert rows(spark.table(name)) == [("a", None), ("b", "1"), ("b", "1")]


def test_large_csv_file_is_written_and_read_by_multiple_tasks(
    spark, frame, tmp_path, either_size
):
    lines = [
        (1, 1, "b,a"),
        *((1, n, f"{n},{-n}") for n in range(2, 900)),
        (2, 1, "a,b"),
        (2, 2, "x,y"),
    ]
    write_csv_files(
        frame(lines[::-1], "file INT, line_no INT, line STRING"),
        str(tmp_path / "out"),
        lines_per_part=400,
    )
    assert len(list(tmp_path.glob("out/file=1/*/*.txt"))) == 3
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = rows(
            read_csv_files(spark, [str(tmp_path / "out")])
            .columns(["a", "b"])
            .drop("file")
        )
    assert actual == sort_rows(
        [*((str(-n), str(n)) for n in range(2, 900)), ("x", "y")]
    )


def test_connector_receives_sorted_partitions_and_column_mapping(spark, tmp_path):
    class Recorder(DataSource, DataSourceWriter):
        """Fake external store that records the options and rows it receives from each task."""

        def writer(self, schema, overwrite):
            return self

        def write(self, iterator):
            partition_rows = [list(row) for row in iterator]
            payload = {"options": dict(self.options), "rows": partition_rows}
            Path(self.options["notes"], f"{partition_rows[0][0]}.json").write_text(
                json.dumps(payload)
            )
            return WriterCommitMessage()

    spark.dataSource.register(Recorder)
    source_df = spark.range(300).selectExpr(
        "id * 37 % 100 AS id", "NULLIF(id % 2, 0) AS odd"
    )
    mapping = ColumnMapping(source_df.schema, key="id")
    name = TableName("ns", "t")
    write_to_connector(
        source_df.coalesce(1),
        mapping,
        name,
        "Recorder",
        partitions=3,
        notes=str(tmp_path),
    )

    payloads = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.iterdir(), key=lambda path: path.stem)
    ]
    assert len(payloads) == 3
    assert all(
        (p["options"]["catalog"], p["options"]["newtable"])
        == (mapping.to_json(name), "5")
        for p in payloads
    )
    written_rows = [row for payload in payloads for row in payload["rows"]]
    assert written_rows == sorted(
        ([str(n * 37 % 100), "1" if n % 2 else None] for n in range(300)),
        key=lambda row: row[0],
    )


def test_connector_output_is_independent_of_format_and_partition_count(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    assert rows(connector_write(spark, data_dir, "orc", 5)) == rows(
        connector_write(spark, data_dir, "json", 1)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")

from __future__ import annotations

import pytest

from cellframe import folders, ingest
from cellframe.storage import sink_table
from cellframe.storage.sink_table import SinkTable
from tests.comparing import rows
from tests.stopping import Stopped, stop_after_call

OLD_ROWS_SQL = "SELECT concat('k', id) AS rowkey, 'old;,' AS url FROM range(3)"
NEW_ROWS_SQL = "SELECT 'new;,' AS url, 'k' AS rowkey"
OLD_ROWS = [(f"k{n}", "old;,") for n in range(3)]
NEW_ROW = ("k", "new;,")


@pytest.fixture
def sink(spark, new_name):
    """Provide a function that loads into a single catalog table and returns that table as a DataFrame."""
    table_name = new_name()

    def load(source, file_format="parquet", ingestion=None, family=None, **options):
        settings = {"ingestion": ingestion, "family": family, "output_options": options}
        ingest(
            spark,
            source,
            table_name.name,
            output_format=file_format,
            preview_rows=0,
            **settings,
        )
        return spark.table(str(table_name))

    load.name = table_name
    return load


def test_failed_truncate_write_preserves_existing_rows(spark, sink):
    original_df = sink(OLD_ROWS_SQL)
    with pytest.raises(Exception, match="nope"):
        sink(NEW_ROWS_SQL, ingestion="truncate", compression="nope")
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'k' AS rowkey", "IF(id = 3, raise_error('lost'), '') AS url"
    )
    with pytest.raises(Exception, match="lost"):
        SinkTable(spark, sink.name, "parquet").write(failing_df, {}, truncate=True)
    assert rows(original_df) == rows(spark.table(str(sink.name))) == OLD_ROWS


@pytest.mark.parametrize(
    "stop",
    [(sink_table, "set_properties"), (SinkTable, "_set_options"), (folders, "move")],
    ids=lambda stop: stop[1],
)
def test_next_write_completes_interrupted_swap(sink, stop):
    sink(OLD_ROWS_SQL)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        stop_after_call(patch, *stop)
        sink(NEW_ROWS_SQL, ingestion="truncate")
    assert rows(sink(NEW_ROWS_SQL)) == [NEW_ROW] * 2


def test_options_apply_per_write_and_mapping_change_requires_truncate(sink):
    sink(OLD_ROWS_SQL)
    assert sorted(
        path.split(".")[-2]
        for path in sink(NEW_ROWS_SQL, compression="gzip").inputFiles()
    ) == ["gz", "snappy"]
    with pytest.raises(ValueError, match="catalog"):
        sink(NEW_ROWS_SQL, family="e")
    sink(NEW_ROWS_SQL, ingestion="truncate", family="e")
    assert rows(sink(NEW_ROWS_SQL, family="e")) == [NEW_ROW] * 2


def test_csv_dialect_change_requires_truncate(sink):
    sink(OLD_ROWS_SQL, "csv", sep=";")
    with pytest.raises(ValueError, match="sep"):
        sink(NEW_ROWS_SQL, "csv", SEP=",")
    assert rows(sink(NEW_ROWS_SQL, "csv")) == [NEW_ROW, *OLD_ROWS]
    assert rows(
        sink(NEW_ROWS_SQL, "csv", "truncate", sep="\t", header="true", quote="'")
    ) == [NEW_ROW]


def test_external_table_allows_append_but_rejects_truncate(spark, sink, tmp_path):
    spark.sql(OLD_ROWS_SQL).write.saveAsTable(
        str(sink.name), path=str(tmp_path / "theirs")
    )
    with pytest.raises(ValueError, match="external"):
        sink(NEW_ROWS_SQL, ingestion="truncate")
    assert rows(sink(NEW_ROWS_SQL)) == [NEW_ROW, *OLD_ROWS]

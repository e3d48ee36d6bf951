from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cellframe.model import CELL_SCHEMA, TableName
from cellframe.session import build_session
from cellframe.sources.local import create_report_df
from cellframe.storage.table import CellTable
from tests.large_paths import large_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from tuples, using the cell schema by default."""

    def make_df(rows: list[tuple], schema: str = CELL_SCHEMA) -> DataFrame:
        columns = create_report_df(spark, [], schema).columns
        return create_report_df(
            spark, (dict(zip(columns, row)) for row in rows), schema
        )

    return make_df


@pytest.fixture
def new_name() -> Callable[[], TableName]:
    return lambda: TableName("default", f"t_{uuid.uuid4().hex}")


@pytest.fixture
def new_table(spark: SparkSession, frame, new_name) -> Callable[..., CellTable]:
    """Return a factory that creates a cell table with the given cell versions and split points."""

    def make_table(
        cells: list[tuple] = (), split_points: tuple[str, ...] = ("m",)
    ) -> CellTable:
        table = CellTable.create(spark, new_name(), split_points)
        if cells:
            table.append(frame(cells))
        return table

    return make_table


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and on the code paths for data too large to broadcast."""
    if request.param == "small":
        yield
    else:
        with large_paths(spark):
            yield

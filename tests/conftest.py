"""Shared fixtures: one Spark session for all tests, and sample tables with edge-case rows added."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mintmart.operators.ordered import HOT_KEY_SETTING
from mintmart.session import build_session
from mintmart.sources.tables import SCHEMAS
from mintmart.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the directory of the unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def folder(sample, tmp_path_factory) -> str:
    """Copy the sample tables, append `EDGE_CASE_ROWS`, and return the new directory."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        sample_table = pq.read_table(f"{sample}/{name}.parquet")
        extra_rows = [
            dict(zip(sample_table.column_names, row))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(extra_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def table(folder):
    """Return a function that reads a table in `folder` as a list of dicts."""
    return lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def duck(folder):
    """Yield a function that runs DuckDB SQL on the tables in `folder` and returns an Arrow table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    yield lambda statement: connection.sql(statement).to_arrow_table()
    connection.close()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-input code paths on small data: no auto-broadcast, many partitions and files."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_KEY_SETTING: "0",
        }
    )

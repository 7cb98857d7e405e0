"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads selected columns of a sample table as a list of tuples."""

    def read_columns(table_name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{sample}/{table_name}.parquet", columns=list(columns))
        return list(zip(*table.to_pydict().values()))

    return read_columns

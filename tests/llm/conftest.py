import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def data_dir(tmp_path):
    """Return a function that writes DataFrames as Parquet to a temporary directory and returns its path."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables

import os

import pytest
from pyspark.sql import DataFrameWriter

from medsift.session import build_session
from medsift.sources.store import FolderStore
from tests.odd_tables import write_blank_tables, write_empty_tables, write_odd_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = build_session(
        "medsift-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of each intermediate table written during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


class DataFolders(dict):
    """Paths of generated test datasets by name. Other names resolve under ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Generate the test datasets and return their folders by name."""
    folders = DataFolders()
    writers = {
        "odd": write_odd_tables,
        "blank": write_blank_tables,
        "empty": write_empty_tables,
    }
    for name, write_tables in writers.items():
        folder = tmp_path_factory.mktemp(name)
        write_tables(folder)
        folders[name] = str(folder)
    return folders

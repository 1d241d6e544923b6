"""Manage intermediate data on shared storage so that it survives executor loss."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from medsift.session import is_local
from medsift.sources.files import FileSystemClient

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="medsift-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on shared storage that lasts until the application exits."""
    folder = f"{shared_folder(spark).rstrip('/')}/medsift-{label}-{uuid4().hex}"
    FileSystemClient(spark, folder).make_temporary_folder(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage and gives the planner the actual size: in a join the table is
    broadcast only if it is small, and is otherwise eligible for AQE skew join optimization.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, "table")
    rows.write.parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _table_folders[table] = folder
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union tables returned by :func:`materialize` in a single scan. Their schemas must match."""
    reader = tables[0].sparkSession.read.schema(tables[0].schema)
    return reader.parquet(*(f"{_table_folders[table]}/rows" for table in tables))


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        folder = _table_folders.pop(table)
        FileSystemClient(table.sparkSession, folder).remove(folder)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they need not install it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_work_folder(spark, "code")
    zip_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    FileSystemClient(spark, zip_path).write_bytes(zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

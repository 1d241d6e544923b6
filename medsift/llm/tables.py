"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document marked as high quality in the ``labels`` table."""
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter("quality = 1")
        .select("doc_id")
    )

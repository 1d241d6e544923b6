"""Detect duplicates in a delivery: reports already in the history, and resent chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from medsift.functions.fingerprints import fingerprint, multiset_fingerprint
from medsift.operators.skew import salted_lookup_join
from medsift.workspace import materialize


def reconcile(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Label each incoming report 'no_id', 'new', 'unchanged' or 'changed' against the history.

    Rows are projected to their id and fingerprint before any shuffle, and the history is reduced
    to one row per join key.
    """
    incoming = materialize(feed.select("arrival_id", "report_id", fingerprint()))
    existing = history.filter("report_id IS NOT NULL")
    history_counts = existing.groupBy("report_id").agg(count("*").alias("history_rows"))
    versions = (
        existing.select(fingerprint()).distinct().withColumn("is_known", lit(True))
    )
    joined_df = salted_lookup_join(
        incoming, history_counts, ["report_id"], spread_by="arrival_id"
    )
    joined_df = salted_lookup_join(
        joined_df, versions, ["fingerprint"], spread_by="arrival_id"
    )
    status = (
        when(col("report_id").isNull(), "no_id")
        .when(col("history_rows").isNull(), "new")
        .when(col("is_known"), "unchanged")
        .otherwise("changed")
    )
    labelled = joined_df.select(
        "arrival_id", "report_id", status.alias("status"), "history_rows"
    )
    return labelled.fillna(0, ["history_rows"])


def find_resent_chunks(feed: DataFrame) -> DataFrame:
    """Map each chunk to the first chunk with the same multiset of rows, ignoring row order."""
    chunks = materialize(
        feed.select("chunk_id", fingerprint())
        .groupBy("chunk_id")
        .agg(count("*").alias("num_rows"), multiset_fingerprint().alias("content"))
    )
    originals = chunks.groupBy("content").agg(
        F.min("chunk_id").alias("original_chunk_id")
    )
    return salted_lookup_join(
        chunks, originals, ["content"], spread_by="chunk_id"
    ).selectExpr(
        "chunk_id",
        "num_rows",
        "original_chunk_id",
        "chunk_id != original_chunk_id AS is_resent",
    )

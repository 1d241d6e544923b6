"""Recovery drills: inject faults into the real jobs on an isolated store and report the outcome.

They verify that a failed save is reported and recovered from on a given cluster and file system.
"""

import logging
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from medsift.jobs.batch import publish_indicators
from medsift.jobs.published import read_indicator
from medsift.operators.frame import FRAME_INPUTS
from medsift.operators.indicators import RUNNING_INDICATORS
from medsift.operators.skew import banded_rank, id_bands
from medsift.sources.files import FileSystemClient
from medsift.sources.store import FolderStore, SaveOutcome, temporary_store
from medsift.streaming.indicators import start_indicators
from medsift.streaming.replay import Replay
from medsift.streaming.runner import CATCH_UP, await_queries
from medsift.workspace import materialize

log = logging.getLogger(__name__)

_OUTAGE_MESSAGE = "the store is offline for a drill"


class OfflineStore(FolderStore):
    """A store that allows reads but raises ``OSError`` on every save."""

    def save(self, name: str, df: DataFrame, note: dict | None = None) -> None:
        raise OSError(_OUTAGE_MESSAGE)


def run_blocked_collection_drill(reports: DataFrame, collection: str) -> DataFrame:
    """Run the batch job with a file blocking one collection's path, then remove it and rerun.

    Returns the outcome of each save in both runs, with the row count read back afterwards.
    """
    spark = reports.sparkSession
    store = temporary_store(spark)
    fs = FileSystemClient(spark, store.root)
    blocked_path = f"{store.root}/{collection}"
    fs.write_text(
        blocked_path, "This file stands where the collection's folder belongs."
    )
    outcomes = [
        _read_save_outcome(store, outcome, 1)
        for outcome in publish_indicators(reports, store).saves
    ]
    fs.remove(blocked_path)
    outcomes += [
        _read_save_outcome(store, outcome, 2)
        for outcome in publish_indicators(reports, store).saves
    ]
    if not outcomes:
        schema = "run_no int, collection string, saved boolean, num_rows bigint, error_text string"
        return spark.createDataFrame([], schema)
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("run_no", "collection", "saved", "error_text")
        .agg(F.sum("num_rows").alias("num_rows"))
        .select("run_no", "collection", "saved", "num_rows", "error_text")
    )


def run_stream_restart_drill(feed: DataFrame) -> DataFrame:
    """Stop the manufacturer risk stream halfway, restart it with a failing store, then recover.

    Returns the final collection joined with each manufacturer's report count at the halfway stop.
    """
    risk_indicator = RUNNING_INDICATORS["risk_by_manufacturer"]
    job = partial(
        start_indicators, indicators=RUNNING_INDICATORS.only(risk_indicator.name)
    )
    replay = Replay(feed.select("chunk_id", *FRAME_INPUTS))
    is_first_half = col("chunk_id") <= _get_median_chunk_id(feed)

    replay.deliver(is_first_half)
    replay.catch_up(job)
    counts_at_stop = read_indicator(replay.store, risk_indicator).select(
        "manufacturer", "num_reports"
    )
    counts_at_stop = materialize(counts_at_stop.toDF("maker", "reports_at_stop"))

    replay.deliver(~is_first_half)
    try:
        await_queries(
            job(
                replay.arrivals,
                OfflineStore(feed.sparkSession, replay.store.root),
                CATCH_UP,
            )
        )
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
        log.warning("the stream stopped at the failed save; restarting it")
    else:
        if not feed.filter(~is_first_half).isEmpty():
            raise RuntimeError("The stream ended well although its store was offline.")
    replay.catch_up(job)

    final_df = read_indicator(replay.store, risk_indicator)
    return final_df.join(counts_at_stop, expr("manufacturer <=> maker"), "left").drop(
        "maker"
    )


def _read_save_outcome(
    store: FolderStore, outcome: SaveOutcome, run_no: int
) -> DataFrame:
    """Return a save outcome as rows whose ``num_rows`` sum to the stored collection's row count."""
    row_counts = store.spark.sql(
        f"SELECT bigint({0 if outcome.saved else 'NULL'}) AS num_rows"
    )
    if outcome.saved:
        row_counts = row_counts.union(store.load(outcome.collection).selectExpr("1L"))
    return row_counts.select(
        lit(run_no).alias("run_no"),
        lit(outcome.collection).alias("collection"),
        lit(outcome.saved).alias("saved"),
        lit(outcome.error).cast("string").alias("error_text"),
        "num_rows",
    )


def _get_median_chunk_id(feed: DataFrame) -> int | None:
    """Return the lower median of the distinct chunk ids."""
    chunk_ids = feed.select("chunk_id").distinct()
    ranked = banded_rank(chunk_ids, "rank", col("chunk_id"), id_bands("chunk_id"))
    lower_half = ranked.filter(
        col("rank") * 2 <= chunk_ids.groupBy().count().scalar() + 1
    )
    return lower_half.agg(F.max("chunk_id")).first()[0]

"""Keep indicator collections up to date as reports arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from medsift.jobs.published import publish
from medsift.operators.frame import to_frame
from medsift.operators.indicators import RUNNING_INDICATORS, IndicatorSet
from medsift.sources.csv_reports import stream_reports
from medsift.sources.store import Store
from medsift.streaming.runner import LIVE, StreamSettings, start, await_queries

log = logging.getLogger(__name__)


def watch_folder(
    folder: str,
    store: Store,
    settings: StreamSettings = LIVE,
    files_per_batch: int | None = 1,
    stop_on_failed_save: bool = True,
) -> None:
    """Stream CSV chunks from a folder and update the age group and manufacturer collections.

    Blocks until the stream terminates, and resumes from the checkpoint when called again.
    """
    arrivals = stream_reports(store.spark, folder, files_per_batch)
    log.info("watching %s", folder)
    await_queries(
        start_indicators(
            arrivals, store, settings, stop_on_failed_save=stop_on_failed_save
        )
    )


def start_indicators(
    arrivals: DataFrame,
    store: Store,
    settings: StreamSettings = LIVE,
    indicators: IndicatorSet = RUNNING_INDICATORS,
    stop_on_failed_save: bool = True,
) -> StreamingQuery:
    """Overwrite each indicator's collection with its cumulative result after every micro-batch.

    All indicators share one query, so each file is read once and the collections stay consistent.
    A failed save stops the stream before the batch is committed, and a restart retries the batch.
    With ``stop_on_failed_save=False`` that collection instead stays stale until the next batch.
    """

    def process_batch(tallies_df: DataFrame, batch_id: int) -> None:
        saves = publish(indicators, tallies_df, store, f"batch {batch_id}").saves
        if not saves:
            log.info("batch %d: nothing to save yet", batch_id)
        failures = [
            f"{save.collection} ({save.error})" for save in saves if not save.saved
        ]
        if failures and stop_on_failed_save:
            raise RuntimeError(
                f"batch {batch_id}: could not save {', '.join(failures)}"
            )

    totals_df = indicators.tallies(to_frame(arrivals))
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(process_batch)
    return start(writer, store, indicators.name, settings)

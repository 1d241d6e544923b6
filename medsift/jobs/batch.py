"""Batch job that computes and publishes the eleven drug, event and month indicators."""

import logging

from pyspark.sql import DataFrame

from medsift.jobs.published import PublishResult, publish
from medsift.operators.frame import to_frame
from medsift.operators.indicators import BATCH_INDICATORS
from medsift.sources.csv_reports import read_reports
from medsift.sources.store import Store

log = logging.getLogger(__name__)


def run_batch(input_path: str, store: Store) -> PublishResult:
    """Compute indicators from a folder of CSV exports and overwrite the eleven collections."""
    log.info("reading reports from %s", input_path)
    return publish_indicators(read_reports(store.spark, input_path), store)


def publish_indicators(reports: DataFrame, store: Store) -> PublishResult:
    """Overwrite the eleven collections from one scan of the reports. Empty input writes nothing."""
    aggregates = BATCH_INDICATORS.tallies(to_frame(reports))
    result = publish(BATCH_INDICATORS, aggregates, store, "batch run")
    log.info("loaded %d reports", result.rows_loaded)
    if not result.rows_loaded:
        log.warning("no reports found; the saved collections stay as they are")
    return result

"""End-to-end pipeline: batch indicators, chunking, chunk delivery and streaming indicators."""

from medsift.jobs.batch import run_batch
from medsift.jobs.chunks import (
    CHUNK_SIZE,
    deliver_chunks,
    validate_staging_path,
    split_exports,
)
from medsift.jobs.published import PublishResult
from medsift.sources.store import Store
from medsift.streaming.indicators import watch_folder
from medsift.streaming.runner import CATCH_UP


def run_full_pipeline(
    input_folder: str,
    staging_folder: str,
    watched_folder: str,
    store: Store,
    chunk_size: int = CHUNK_SIZE,
) -> PublishResult:
    """Populate a store with all fifteen collections from a folder of CSV exports, then return.

    The stream starts only after every batch collection is saved. A rerun ingests new export files
    and raises ValueError if a previously delivered file has changed.
    """
    spark = store.spark
    validate_staging_path(spark, staging_folder, watched_folder)
    batch_result = run_batch(input_folder, store)
    if batch_result.failed:
        raise RuntimeError(
            f"The stream was not started; not saved: {', '.join(batch_result.failed)}"
        )
    if batch_result.rows_loaded:
        split_exports(spark, input_folder, staging_folder, chunk_size)
        deliver_chunks(spark, staging_folder, watched_folder)
        watch_folder(watched_folder, store, CATCH_UP, files_per_batch=None)
    return batch_result

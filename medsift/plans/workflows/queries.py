"""Each query runs a job end to end in a work folder and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from medsift.jobs import drills, published
from medsift.jobs.batch import run_batch
from medsift.jobs.chunks import write_chunks
from medsift.jobs.full_run import run_full_pipeline
from medsift.jobs.ingest import REPORTS, load_by_header, load_permissive
from medsift.operators.frame import to_frame
from medsift.operators.indicators import BATCH_INDICATORS
from medsift.operators.skew import ensure_parallelism
from medsift.operators.tallies import compute_tallies
from medsift.sources.store import ConnectorStore, Store, temporary_store
from medsift.sources.tables import export_records, read_feed, history
from medsift.streaming.indicators import watch_folder
from medsift.streaming.runner import CATCH_UP
from medsift.workspace import create_work_folder


def chunk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CSV export into chunk files of 5,000 records and return the manifest."""
    manifest = write_chunks(
        export_records(spark, data_dir), create_work_folder(spark, "staging")
    )
    return manifest.drop("num_repaired", "path", "content_sha256")


def csv_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as typed reports, mapping columns by name to handle reordering."""
    store = temporary_store(spark)
    load_by_header(ensure_parallelism(export_records(spark, data_dir)), store)
    return store.load(REPORTS)


def collection_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history's pair scores, overwrite them with the feed's and read the result back."""
    store = temporary_store(spark)
    indicator = BATCH_INDICATORS["signal_detection"]
    for reports in (history(spark, data_dir), read_feed(spark, data_dir)):
        store.save(
            indicator.name,
            indicator.from_tallies(compute_tallies(to_frame(reports), *indicator.keys)),
        )
    (name,) = store.names()
    return store.load(name)


def batch_failed_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each save's status for a batch run with a blocked collection and its recovery run."""
    return drills.run_blocked_collection_drill(
        history(spark, data_dir), "adverse_events"
    )


def streaming_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturer risk after a stream recovers from a mid-run stop and a failed save."""
    return drills.run_stream_restart_drill(read_feed(spark, data_dir))

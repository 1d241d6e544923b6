"""Load CSV exports into typed tables, in permissive or strict mode, to avoid reparsing them."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from medsift.operators.csv_checks import validate_records
from medsift.schema import REPORT_COLUMNS
from medsift.sources.csv_reports import parse_reports_by_header, read_reports
from medsift.sources.store import FolderStore

log = logging.getLogger(__name__)

REPORTS = "reports"
VALID_REPORTS = "sound_reports"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("record_id", "file_name", "reason", "bad_column", "record_text")


def load_permissive(input_folder: str, store: FolderStore) -> int:
    """Overwrite ``REPORTS`` with all records, nulling invalid values, and return the row count."""
    log.info("reading reports from %s", input_folder)
    return _save_reports(read_reports(store.spark, input_folder), store)


def load_by_header(records: DataFrame, store: FolderStore) -> int:
    """Load in permissive mode, resolving columns by header name instead of position."""
    return _save_reports(parse_reports_by_header(records), store)


def load_strict(records: DataFrame, store: FolderStore) -> None:
    """Overwrite ``VALID_REPORTS`` and ``QUARANTINE``, routing each data record to exactly one.

    Records are parsed once and written directly to their output, so nothing is cached or shuffled.
    """
    is_invalid = col("reason").isNotNull()
    routed_df = validate_records(records).select(
        when(is_invalid, QUARANTINE).otherwise(VALID_REPORTS).alias("collection"),
        *(when(is_invalid, col(name)).alias(name) for name in QUARANTINE_COLUMNS),
        *REPORT_COLUMNS,
    )
    columns_by_collection = {
        VALID_REPORTS: REPORT_COLUMNS,
        QUARANTINE: QUARANTINE_COLUMNS,
    }
    store.save_split(routed_df, "collection", columns_by_collection)


def _save_reports(reports: DataFrame, store: FolderStore) -> int:
    observation = Observation()
    store.save(REPORTS, reports.observe(observation, count("*").alias("rows")))
    log.info("loaded %d reports", observation.get["rows"])
    return observation.get["rows"]

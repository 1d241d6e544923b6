"""Registry of the feed's streaming jobs and the functions that read their stored results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from medsift.jobs.published import stacked_batch_indicators, stacked_running_indicators
from medsift.operators.indicators import BATCH_INDICATORS
from medsift.sources.store import FolderStore
from medsift.streaming import (
    alerts,
    archive,
    audit_trail,
    current_cases,
    frequent_pairs,
    intake,
)
from medsift.streaming.indicators import start_indicators
from medsift.streaming.runner import StreamSettings


@dataclass(frozen=True)
class Monitor:
    """A streaming ``job`` and its ``result`` reader.

    If ``needs_history`` is set, the job takes the historical reports as its first argument.
    """

    job: Callable[..., StreamingQuery | Sequence[StreamingQuery]]
    result: Callable[[FolderStore], DataFrame]
    needs_history: bool = False

    def start(
        self,
        history: DataFrame,
        arrivals: DataFrame,
        store: FolderStore,
        settings: StreamSettings,
    ) -> Sequence[StreamingQuery]:
        """Start or resume the job and return its running queries."""
        job = partial(self.job, history) if self.needs_history else self.job
        queries = job(arrivals, store, settings)
        return queries if isinstance(queries, Sequence) else [queries]


def _collection_loader(name: str) -> Callable[[FolderStore], DataFrame]:
    return lambda store: store.load(name)


MONITORS = {
    "running_indicators": Monitor(start_indicators, stacked_running_indicators),
    "batch_indicators": Monitor(
        partial(start_indicators, indicators=BATCH_INDICATORS), stacked_batch_indicators
    ),
    "report_archive": Monitor(
        archive.start_report_archive, _collection_loader(archive.REPORT_ARCHIVE)
    ),
    "age_group_history": Monitor(
        archive.start_age_group_history, archive.age_group_history
    ),
    "current_risk": Monitor(
        current_cases.start_current_risk, current_cases.current_risk
    ),
    "case_audit_trail": Monitor(audit_trail.start_audit_trail, audit_trail.audit_trail),
    "manufacturer_windows": Monitor(
        intake.start_daily_intake, intake.manufacturer_windows
    ),
    "weekly_drug_counts": Monitor(intake.start_weekly_counts, intake.weekly_counts),
    "frequent_pairs": Monitor(
        frequent_pairs.start_frequent_pairs,
        _collection_loader(frequent_pairs.FREQUENT_PAIRS),
    ),
    "new_pair_alerts": Monitor(
        alerts.start_new_pair_alerts,
        _collection_loader(alerts.NEW_PAIR_ALERTS),
        needs_history=True,
    ),
    "support_alerts": Monitor(
        alerts.start_support_alerts,
        _collection_loader(alerts.SUPPORT_ALERTS),
        needs_history=True,
    ),
}

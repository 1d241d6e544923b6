"""Definitions of the fifteen safety indicators, shared by batch and streaming jobs."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, substring, when

from medsift.operators.tallies import (
    MEASURES,
    MIN_REPORTS,
    PAIR,
    TALLIES,
    tally_aggregates,
    compute_tallies,
)


@dataclass(frozen=True)
class Indicator:
    """The definition of a published table: its grouping keys and metric columns.

    ``columns`` maps each output column to its source tally or measure. ``severe_only`` keeps groups
    with a severe row, and ``supported_only`` keeps groups with more than ``MIN_REPORTS`` reports.
    """

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    severe_only: bool = False
    supported_only: bool = False
    sorted_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column: string for keys, bigint for tallies, double for measures."""
        metric_types = {
            name: "double" if metric in MEASURES else "bigint"
            for name, metric in self.columns.items()
        }
        return dict.fromkeys(self.keys, "string") | metric_types

    @property
    def count_column(self) -> str | None:
        """The name of the first count column, or None if there is none."""
        return next(
            (name for name, dtype in self.types.items() if dtype == "bigint"), None
        )

    @property
    def grouped_by(self) -> str:
        """The label of this indicator's grouping set in the tallies of an :class:`IndicatorSet`."""
        return ",".join(sorted(self.keys))

    @property
    def needed_tallies(self) -> set[str]:
        """The tallies referenced by this indicator's columns and filter condition."""
        sql = " ".join([self._condition(), *self._figures()])
        return TALLIES.keys() & re.findall(r"\w+", sql)

    def compute(self, frame: DataFrame) -> DataFrame:
        """Compute this indicator directly from the report frame, sorted for display."""
        if self.severe_only:
            frame = frame.filter("severity = 'Severe'")
        return self.in_order(
            self.from_tallies(compute_tallies(_with_month(frame), *self.keys))
        )

    def from_tallies(self, tallies: DataFrame) -> DataFrame:
        """Compute this indicator from pre-aggregated tallies with one row per group."""
        return tallies.filter(self._condition()).selectExpr(
            *self.keys, *self._figures()
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort by ``sorted_by``, if set: ascending for a key, descending for a metric."""
        if self.sorted_by is None:
            return df
        return df.orderBy(self.sorted_by, ascending=self.sorted_by in self.keys)

    def _condition(self) -> str:
        severity_filter = ["num_severe_rows > 0"] if self.severe_only else []
        support_filter = [f"num_reports > {MIN_REPORTS}"] if self.supported_only else []
        return " AND ".join(severity_filter + support_filter) or "true"

    def _figures(self) -> list[str]:
        return [
            f"{MEASURES.get(metric, metric)} AS {name}"
            for name, metric in self.columns.items()
        ]


class IndicatorSet:
    """Indicators that are computed together from one scan and one shuffle of the reports."""

    def __init__(self, name: str, *indicators: Indicator):
        self.name = name
        self._indicators = {indicator.name: indicator for indicator in indicators}

    def __iter__(self) -> Iterator[Indicator]:
        return iter(self._indicators.values())

    def __contains__(self, name: str) -> bool:
        return name in self._indicators

    def __getitem__(self, name: str) -> Indicator:
        return self._indicators[name]

    def only(self, name: str) -> "IndicatorSet":
        """Return a set containing only the named indicator, for a single-indicator stream."""
        return IndicatorSet(name, self[name])

    def tallies(self, frame: DataFrame) -> DataFrame:
        """Aggregate the tallies for every indicator's grouping set, labelled by ``grouped_by``."""
        grouping_sets = list(dict.fromkeys(indicator.keys for indicator in self))
        keys = sorted(set().union(*grouping_sets))
        tally_names = {"num_rows"}.union(
            *(indicator.needed_tallies for indicator in self)
        )
        grouped_keys = (when(F.grouping(key) == 0, key) for key in keys)
        return (
            _with_month(frame)
            .groupingSets([list(grouping) for grouping in grouping_sets], *keys)
            .agg(
                concat_ws(",", *grouped_keys).alias("grouped_by"),
                *tally_aggregates(*sorted(tally_names)),
            )
        )

    def results(self, tallies: DataFrame) -> dict[str, DataFrame]:
        """Return each indicator's unsorted result by name, given the output of :meth:`tallies`."""
        return {
            indicator.name: indicator.from_tallies(
                tallies.filter(col("grouped_by") == indicator.grouped_by)
            )
            for indicator in self
        }


def _with_month(frame: DataFrame) -> DataFrame:
    """Add ``report_month`` as the unparsed YYYY-MM prefix, so malformed dates remain visible."""
    return frame.withColumn("report_month", substring("report_date", 1, len("YYYY-MM")))


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_DRUG = ("drug_name",)
_EVENT = ("adverse_event",)
_MONTH = ("report_month",)
_AGE_GROUP = ("age_group",)
_MANUFACTURER = ("manufacturer",)

BATCH_INDICATORS = IndicatorSet(
    "batch_indicators",
    Indicator(
        "top_drugs", _DRUG, {"report_count": "num_reports"}, sorted_by="report_count"
    ),
    Indicator("number_of_reports", _DRUG, _identity_mapping("num_reports")),
    Indicator(
        "severe_reports",
        _DRUG,
        _identity_mapping("num_severe_reports"),
        severe_only=True,
    ),
    Indicator(
        "adverse_events", _EVENT, {"event_count": "num_events"}, sorted_by="event_count"
    ),
    Indicator(
        "severe_adverse_events",
        _EVENT,
        {"num_severe_events": "num_severe_reports"},
        severe_only=True,
        sorted_by="num_severe_events",
    ),
    Indicator(
        "monthly_reports",
        _MONTH,
        _identity_mapping("num_reports"),
        sorted_by="report_month",
    ),
    Indicator(
        "severe_monthly_reports",
        _MONTH,
        _identity_mapping("num_severe_reports"),
        severe_only=True,
        sorted_by="report_month",
    ),
    Indicator(
        "risk_score",
        _DRUG,
        _identity_mapping("num_reports", "mean_severity", "risk_score"),
        sorted_by="risk_score",
    ),
    Indicator(
        "signal_detection",
        PAIR,
        _identity_mapping("num_reports", "mean_severity", "signal_score"),
        sorted_by="signal_score",
    ),
    Indicator(
        "hospitalization_by_drug",
        _DRUG,
        _identity_mapping("num_reports", "hospitalization_rate"),
        supported_only=True,
        sorted_by="hospitalization_rate",
    ),
    Indicator(
        "fatality_by_drug",
        _DRUG,
        _identity_mapping("num_reports", "fatality_rate"),
        supported_only=True,
        sorted_by="fatality_rate",
    ),
)

RUNNING_INDICATORS = IndicatorSet(
    "running_indicators",
    Indicator("population_at_risk", _AGE_GROUP, _identity_mapping("num_reports")),
    Indicator("mean_severity_by_age", _AGE_GROUP, _identity_mapping("mean_severity")),
    Indicator(
        "reports_by_manufacturer", _MANUFACTURER, _identity_mapping("num_reports")
    ),
    Indicator(
        "risk_by_manufacturer",
        _MANUFACTURER,
        _identity_mapping("num_reports", "mean_severity", "risk_score"),
    ),
)

INDICATOR_NAMES = tuple(
    indicator.name for indicator in (*BATCH_INDICATORS, *RUNNING_INDICATORS)
)

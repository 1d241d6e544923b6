"""Additive aggregates (tallies) over the report frame, and the measures derived from them.

Every count, mean, rate and score is derived from a few sums. Sums are partially aggregated in each
task, so a hot drug key causes no skew, and they merge exactly: from pairs to drugs, from days to
weeks, and across incremental loads. Spark prunes the ones a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Rates and models need more than this many reports to be meaningful.
MIN_REPORTS = 10

# Weights of (number of reports, mean seriousness) in the two scores.
RISK_WEIGHTS = (0.4, 0.6)
SIGNAL_WEIGHTS = (0.3, 0.7)

PAIR = ("drug_name", "adverse_event")

# A "report" is a row with a non-null report_id. Other rows still count toward means and rates.
TALLIES = {
    "num_rows": "count(*)",
    "num_reports": "count(report_id)",
    "num_severe_rows": "count_if(severity = 'Severe')",
    "num_severe_reports": "count_if(severity = 'Severe' AND report_id IS NOT NULL)",
    "num_events": "count(adverse_event)",
    "num_recovered": "count_if(outcome = 'Recovered')",
    "num_hospitalized": "count_if(is_hospitalized)",
    "num_hospitalized_known": "count(is_hospitalized)",
    "num_fatal": "count_if(is_fatal)",
    "num_fatal_known": "count(is_fatal)",
    "score_sum": "sum(seriousness_score)",
}

_WEIGHTED_SCORE = "{}D * num_reports + {}D * (score_sum / num_rows)"
MEASURES = {
    "mean_severity": "score_sum / num_rows",
    "risk_score": _WEIGHTED_SCORE.format(*RISK_WEIGHTS),
    "signal_score": _WEIGHTED_SCORE.format(*SIGNAL_WEIGHTS),
    "hospitalization_rate": "try_divide(num_hospitalized, num_hospitalized_known)",
    "fatality_rate": "try_divide(num_fatal, num_fatal_known)",
    "recovery_rate": "num_recovered / num_rows",
}

# The tallies needed to compute mean seriousness and both scores.
SCORE_TALLIES = ("num_rows", "num_reports", "score_sum")


def tally_aggregates(*names: str) -> list[Column]:
    """Return aggregates that compute the named tallies (default: all) from report frame rows."""
    return [expr(f"{TALLIES[name]} AS {name}") for name in names or TALLIES]


def merge_aggregates(*names: str) -> list[Column]:
    """Return aggregates that merge the named tallies (default: all) by summing them."""
    return [expr(f"sum({name}) AS {name}") for name in names or TALLIES]


def measure_columns(*names: str) -> list[Column]:
    """Derive the named measures from tallies. Other names pass through as plain columns."""
    return [expr(f"{MEASURES.get(name, name)} AS {name}") for name in names]


def compute_tallies(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute all tallies grouped by ``keys``, including groups with null keys."""
    return frame.groupBy(*keys).agg(*tally_aggregates())

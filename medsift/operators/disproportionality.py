"""Disproportionality analysis: find events reported more often with a drug than with all others.

Each drug-event pair has a 2x2 contingency table: ``a`` counts reports with both, ``b`` with only
the drug, ``c`` with only the event and ``d`` with neither. Reports are counted once per pair, and
all other statistics are derived from those counts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    row_number,
    struct,
    year,
)

from medsift.functions.reports import all_not_null, parse_date
from medsift.functions.statistics import Z_95, exact_product_sql
from medsift.operators.skew import lookup_join, materialize_with_size
from medsift.operators.tallies import PAIR
from medsift.workspace import materialize, materialize_with_metrics, release

# Standard signal detection thresholds (Evans et al., 2001).
MIN_PAIR_REPORTS = 3
MIN_PRR = 2
MIN_CHI_SQUARE = 4

MAX_UNMASKING_PASSES = 5

_ODDS_RATIO = "try_divide(double(a) * d, double(b) * c)"
_CROSS_PRODUCT_DIFF = f"({exact_product_sql('a', 'd')} - {exact_product_sql('b', 'c')})"
_MARGINS = "double(a + b) * (c + d) * (a + c) * (b + d)"
_CHI_SQUARE = f"try_divide((a + b + c + d) * pow({_CROSS_PRODUCT_DIFF}, 2), {_MARGINS})"
# The lower 95% credible limit of the information component, for ``e`` expected reports.
_IC_LOWER = "log2((a + 0.5D) / (e + 0.5D)) - 3.3D * pow(a + 0.5D, -0.5) - 2 * pow(a + 0.5D, -1.5)"


def count_pairs(df: DataFrame, *group_by: str | Column) -> DataFrame:
    """Count reports as ``a`` per drug-event pair and any additional ``group_by`` columns."""
    valid_df = df.filter(all_not_null("report_id", *PAIR))
    return valid_df.groupBy(*PAIR, *group_by).agg(count("*").alias("a"))


def build_contingency_tables(
    counts: DataFrame, total: int | None = None, event_bytes: int | None = None
) -> DataFrame:
    """Build each pair's contingency table ``a``, ``b``, ``c``, ``d`` from the pair counts ``a``.

    Pass ``total`` if the counts are already materialized, and ``event_bytes`` if the size of the
    event totals table is known. Event totals are joined because drug names are free text, so a
    common event has too many pairs for a single window partition.
    """
    a = col("a")
    if total is None:
        counts, metrics = materialize_with_metrics(counts, total=F.sum(a))
        total = metrics["total"] or 0
    event_totals = _sum_counts_by(counts, ["adverse_event"], "of_event")
    drug_total = F.sum(a).over(Window.partitionBy("drug_name"))
    return (
        lookup_join(counts, event_totals, ["adverse_event"], "drug_name", event_bytes)
        .select(*PAIR, a, (drug_total - a).alias("b"), (col("of_event") - a).alias("c"))
        .withColumn("d", total - expr("a + b + c"))
    )


def is_signal() -> Column:
    """Test a contingency table against the signal thresholds, exactly for up to a trillion reports.

    The chi-square test uses floating point unless the result is very close to the threshold. The
    exact test is ``n * (a*d - b*c)**2 >= threshold * drug_margins * event_margins``, whose sides
    can exceed 38 digits. Near the threshold they fit once the whole multiples of ``n`` in
    ``drug_margins`` are moved to the left-hand side.
    """
    meets_min_prr = f"{exact_product_sql('a', 'c + d')} >= {exact_product_sql(f'{MIN_PRR} * c', 'a + b')}"
    n = "(a + b + c + d)"
    drug_margins = exact_product_sql("a + b", "c + d")
    scaled_event_margins = exact_product_sql(f"{MIN_CHI_SQUARE} * (a + c)", "b + d")
    lhs = f"({_CROSS_PRODUCT_DIFF} * {_CROSS_PRODUCT_DIFF} - ({drug_margins} DIV {n}) * {scaled_event_margins}) * {n}"
    rhs = f"({drug_margins} % {n}) * {scaled_event_margins}"
    estimate = f"{n} * pow(double(a) * d - double(b) * c, 2) / ({_MARGINS})"
    return expr(
        f"""CASE WHEN a < {MIN_PAIR_REPORTS} OR c = 0 OR NOT {meets_min_prr} THEN false
                 WHEN abs({estimate} - {MIN_CHI_SQUARE}) > 1e-12 THEN {estimate} > {MIN_CHI_SQUARE}
                 ELSE {lhs} >= {rhs} END"""
    )


def reporting_ratio() -> Column:
    """Return a contingency table's proportional reporting ratio (PRR), or null if ``c`` is 0."""
    return expr("try_divide(a / (a + b), try_divide(c, c + d))")


def screen_signals(counts: DataFrame) -> DataFrame:
    """Compute each pair's PRR, odds ratio with 95% limits, chi-square and signal flag."""
    odds_ratio = expr(f"if(d > 0, {_ODDS_RATIO}, NULL)")
    margin = expr(
        f"if(least(b, c, d) > 0, {Z_95}D * sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL)"
    )
    return (
        build_contingency_tables(counts)
        .filter(col("a") >= MIN_PAIR_REPORTS)
        .select(
            *PAIR,
            col("a").alias("num_reports"),
            reporting_ratio().alias("prr"),
            odds_ratio.alias("ror"),
            (odds_ratio * exp(-margin)).alias("ror_lower"),
            (odds_ratio * exp(margin)).alias("ror_upper"),
            expr(_CHI_SQUARE).alias("chi_square"),
            is_signal().alias("is_signal"),
        )
    )


def unmask_signals(
    counts: DataFrame, max_passes: int = MAX_UNMASKING_PASSES
) -> DataFrame:
    """Screen iteratively, removing flagged pairs from the background after each pass.

    A strong signal inflates its event's background rate, which masks weaker signals.
    """
    initial_counts, metrics = materialize_with_metrics(counts, total=F.sum("a"))
    counts = initial_counts
    signal_dfs = []
    total = metrics["total"] or 0
    # Measure the event table once, since later passes never have more events than the first.
    event_totals, event_bytes = materialize_with_size(
        _sum_counts_by(counts, ["adverse_event"], "of_event")
    )
    for pass_number in range(1, max_passes + 1):
        screened, metrics = materialize_with_metrics(
            build_contingency_tables(counts, total, event_bytes).select(
                *PAIR, "a", reporting_ratio().alias("prr"), is_signal().alias("flagged")
            ),
            flagged=count_if("flagged"),
            remaining=expr("sum(if(flagged, 0, a))"),
        )
        signal_dfs.append(
            screened.filter("flagged").selectExpr(
                *PAIR, f"{pass_number} AS found_in_round", "a AS num_reports", "prr"
            )
        )
        if not metrics["flagged"]:
            break
        counts = screened.filter("NOT flagged")
        total = metrics["remaining"]
    release(initial_counts, event_totals)
    return reduce(DataFrame.union, signal_dfs)


def expand_pairs_by_stratum(pairs: DataFrame, stratum_counts: DataFrame) -> DataFrame:
    """Return one row per pair and stratum that contains both its drug and its event.

    ``stratum_counts`` is the output of :func:`count_pairs` grouped by a struct column ``stratum``.
    Rows carry the stratum's report totals for the drug (``of_drug``), the event (``of_event``)
    and all drugs (``n``).
    """
    drug_totals = _sum_counts_by(stratum_counts, ["drug_name", "stratum"], "of_drug")
    event_totals = _sum_counts_by(
        stratum_counts, ["adverse_event", "stratum"], "of_event"
    ).withColumn("n", F.sum("of_event").over(Window.partitionBy("stratum")))
    pair_strata = pairs.join(drug_totals, "drug_name")
    joined_df = lookup_join(
        pair_strata, event_totals, ["adverse_event", "stratum"], spread_by="drug_name"
    )
    return joined_df.filter("of_event IS NOT NULL")


def compute_adjusted_odds_ratios(df: DataFrame, *strata: str) -> DataFrame:
    """Compute each pair's crude odds ratio and its Mantel-Haenszel odds ratio over ``strata``."""
    stratum_counts = materialize(count_pairs(df, struct(*strata).alias("stratum")))
    counts, metrics = materialize_with_metrics(
        _sum_counts_by(stratum_counts, PAIR, "a"), total=F.sum("a")
    )
    has_min_reports = col("a") >= MIN_PAIR_REPORTS
    adjusted = (
        expand_pairs_by_stratum(
            counts.filter(has_min_reports).select(*PAIR), stratum_counts
        )
        .join(stratum_counts, [*PAIR, "stratum"], "left")
        .fillna(0, ["a"])
        .withColumns({"b": expr("of_drug - a"), "c": expr("of_event - a")})
        .withColumn("d", expr("n - a - b - c"))
        .groupBy(*PAIR)
        .agg(
            expr(
                "try_divide(sum(double(a) * d / n), sum(double(b) * c / n)) AS adjusted_ror"
            )
        )
    )
    crude = build_contingency_tables(counts, metrics["total"]).filter(has_min_reports)
    crude = crude.selectExpr(*PAIR, "a AS num_reports", f"{_ODDS_RATIO} AS crude_ror")
    return crude.join(adjusted, list(PAIR))


def screen_subgroups(df: DataFrame, *dimensions: str) -> DataFrame:
    """Find pairs that are a signal within a subgroup of a dimension, but not across all reports.

    For example, a risk specific to children is diluted by adults taking the same drug. Each
    subgroup is screened against its own background. Null and "Unknown" do not count as subgroups.
    """
    stack_rows = [f"'{name}', nullif({name}, 'Unknown')" for name in dimensions] + [
        "'all', 'all'"
    ]
    subgroup_key = ["dimension", "subgroup"]
    subgroup_counts = materialize(
        count_pairs(df, *dimensions)
        .selectExpr(
            *PAIR,
            "a",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) ({', '.join(subgroup_key)})",
        )
        .groupBy(*PAIR, *subgroup_key)
        .agg(F.sum("a").alias("a"))
    )
    event_totals = _sum_counts_by(
        subgroup_counts, ["adverse_event", *subgroup_key], "of_event"
    ).withColumn("n", F.sum("of_event").over(Window.partitionBy(*subgroup_key)))
    drug_total = F.sum("a").over(Window.partitionBy("drug_name", *subgroup_key))
    screened = materialize(
        lookup_join(
            subgroup_counts,
            event_totals,
            ["adverse_event", *subgroup_key],
            spread_by="drug_name",
        )
        .withColumns({"b": drug_total - col("a"), "c": expr("of_event - a")})
        .withColumn("d", expr("n - a - b - c"))
        .filter(col("a") >= MIN_PAIR_REPORTS)
        .select(
            *PAIR,
            *subgroup_key,
            "a",
            reporting_ratio().alias("prr"),
            is_signal().alias("flagged"),
        )
    )
    unflagged_overall = screened.filter("dimension = 'all' AND NOT flagged")
    return (
        screened.filter("flagged")
        .join(unflagged_overall.selectExpr(*PAIR, "prr AS overall_prr"), list(PAIR))
        .selectExpr(*PAIR, *subgroup_key, "a AS num_reports", "prr", "overall_prr")
    )


def find_first_detection(df: DataFrame) -> DataFrame:
    """Find the first quarter in which each pair was a signal, using reports as of quarter end.

    A pair is a signal when the lower credible limit of its information component is positive
    (Norén et al., 2013). Running totals evaluate every quarter in a single pass.
    """
    report_date = parse_date("report_date")
    quarter = (year(report_date) * 4 + F.quarter(report_date) - 1).alias("quarter")
    quarterly_counts = materialize(count_pairs(df, quarter)).filter(
        all_not_null("quarter")
    )

    def compute_running_totals(keys: Sequence[str], name: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("quarter")
        return _sum_counts_by(quarterly_counts, [*keys, "quarter"], name).withColumn(
            name, F.sum(name).over(window)
        )

    pair_window = Window.partitionBy(*PAIR).orderBy("quarter")
    # With fewer than three reports, the lower limit is negative even if the expected count is zero.
    cumulative_counts = quarterly_counts.withColumn(
        "a", F.sum("a").over(pair_window)
    ).filter("a >= 3")
    event_totals = compute_running_totals(["adverse_event"], "of_event")
    return (
        lookup_join(
            cumulative_counts,
            event_totals,
            ["adverse_event", "quarter"],
            spread_by="drug_name",
        )
        .join(
            compute_running_totals(["drug_name"], "of_drug"), ["drug_name", "quarter"]
        )
        # Safe to broadcast: four-digit years span at most 40,000 quarters.
        .join(broadcast(compute_running_totals([], "n")), "quarter")
        .withColumn("e", expr("double(of_drug) * of_event / n"))
        .withColumn("ic_lower", expr(_IC_LOWER))
        .filter("ic_lower > 0")
        .withColumn("position", row_number().over(pair_window))
        .filter("position = 1")
        .selectExpr(
            *PAIR,
            "format_string('%04d-Q%d', quarter DIV 4, quarter % 4 + 1) AS first_quarter",
            "a AS num_reports",
            "e AS expected_reports",
            "ic_lower",
        )
    )


def _sum_counts_by(
    counts: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("a").alias(output_column))

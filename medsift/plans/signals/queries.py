"""Signal screening over historical reports."""

from pyspark.sql import DataFrame, SparkSession

from medsift.models.empirical_bayes import compute_shrunk_ratios
from medsift.operators import co_medication, disproportionality, reactions
from medsift.operators.frame import to_frame
from medsift.operators.similarity import find_nearest_drugs
from medsift.sources.tables import read_all_reports, history, other_drugs

# Patient demographics confound drug-event associations, so comparisons are stratified by these.
PATIENT_STRATA = ("age_group", "patient_sex")


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen drug-event pairs for disproportionate reporting relative to all other drugs."""
    return disproportionality.screen_signals(_load_pair_counts(spark, data_dir))


def unmasked_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmask signals by screening iteratively, excluding those already flagged."""
    return disproportionality.unmask_signals(_load_pair_counts(spark, data_dir))


def stratified_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's reporting odds ratio, crude and adjusted for age group and sex."""
    frame = to_frame(history(spark, data_dir), "patient_sex")
    return disproportionality.compute_adjusted_odds_ratios(frame, *PATIENT_STRATA)


def subgroup_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that are signals within an age group or sex but not overall."""
    frame = to_frame(history(spark, data_dir), "patient_sex")
    return disproportionality.screen_subgroups(frame, *PATIENT_STRATA)


def signal_first_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter in which each pair was first detected as a signal."""
    return disproportionality.find_first_detection(to_frame(history(spark, data_dir)))


def empirical_bayes_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by shrunk observed-to-expected ratio, with credible intervals."""
    return compute_shrunk_ratios(
        to_frame(history(spark, data_dir), "patient_sex"), *PATIENT_STRATA
    )


def similar_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drug's five nearest neighbors by adverse event profile."""
    return find_nearest_drugs(_load_pair_counts(spark, data_dir))


def drug_interaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen pairs of concomitant drugs for events that neither drug explains alone."""
    return co_medication.find_interactions(_load_case_counts(spark, data_dir))


def bystander_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals explained by a concomitant drug, along with that drug."""
    return co_medication.find_bystander_signals(_load_case_counts(spark, data_dir))


def all_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal scores over all listed reactions, not just the primary one."""
    return reactions.score_listed_reactions(history(spark, data_dir))


def reaction_outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes per reaction."""
    return reactions.summarize_outcomes(history(spark, data_dir))


def reaction_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring reactions per drug, with their lift."""
    return reactions.compute_cooccurrence(history(spark, data_dir))


def reaction_syndromes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of reactions that frequently occur in the same case."""
    return reactions.find_syndromes(history(spark, data_dir))


def _load_case_counts(spark: SparkSession, data_dir: str) -> co_medication.CaseCounts:
    return co_medication.count_cases(
        read_all_reports(spark, data_dir), other_drugs(spark, data_dir)
    )


def _load_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disproportionality.count_pairs(to_frame(history(spark, data_dir)))

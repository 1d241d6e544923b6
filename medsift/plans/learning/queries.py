"""Prediction and clustering queries using models trained on historical reports."""

from pyspark.sql import DataFrame, SparkSession

from medsift.models.drug_clusters import cluster_drugs
from medsift.models.fatality import estimate_fatality_odds
from medsift.models.forecast import forecast_volume
from medsift.models.triage import score_reports, train_triage
from medsift.operators.frame import to_frame
from medsift.sources.tables import read_feed, history
from medsift.workspace import create_work_folder


def serious_report_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the history and predict the probability that each feed report is serious."""
    model_folder = f"{create_work_folder(spark, 'models')}/triage"
    train_triage(history(spark, data_dir), model_folder)
    return score_reports(read_feed(spark, data_dir), model_folder, "arrival_id")


def adjusted_fatality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drug's odds of a fatal report, adjusted for age, sex and number of drugs."""
    return estimate_fatality_odds(history(spark, data_dir))


def drug_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drugs into five clusters by their seriousness and recovery profile."""
    return cluster_drugs(history(spark, data_dir))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of report volume per drug; the first six are a backtest."""
    return forecast_volume(to_frame(history(spark, data_dir)))

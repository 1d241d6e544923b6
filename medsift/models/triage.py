"""Predict whether a report will be marked serious from drug, reaction and patient features.

The model is a ridge logistic regression over hashed categorical features. Feature hashing keeps
the model size fixed regardless of cardinality and allows it to score unseen values.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from medsift.functions.reports import normalize_text, plausible_age
from medsift.workspace import materialize_with_metrics, release

HASHED_FEATURES = 2**16
# L2 regularization strength, relative to the log-loss summed over all reports.
RIDGE = 2.0
TOLERANCE = 1e-4
# Training normally converges in a few dozen iterations, so reaching this limit is a failure.
MAX_ITERATIONS = 500


def train_triage(history: DataFrame, model_dir: str) -> int:
    """Train on all reports labelled 'Yes' or 'No' and save the model to a new directory.

    Returns the number of iterations needed to converge.
    """
    features = _feature_columns()
    train_df = (
        history.select(
            *(column.alias(name) for name, column in features.items()), _is_serious()
        )
        .filter("is_serious IS NOT NULL")
        .groupBy(*features, col("is_serious").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudo-count of 0.5 per class keeps the model finite on single-class or empty history.
    prior = history.sparkSession.sql("VALUES (0D, 0.5D), (1D, 0.5D) t(label, weight)")
    train_df, metrics = materialize_with_metrics(
        train_df.unionByName(prior, allowMissingColumns=True), reports=F.sum("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=RIDGE / metrics["reports"],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(hasher.transform(train_df))
    iterations = model.summary.totalIterations
    release(train_df)
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The triage model did not converge in {MAX_ITERATIONS} iterations."
        )
    PipelineModel([hasher, model]).save(model_dir)
    return iterations


def score_reports(reports: DataFrame, model_dir: str, *keep: str) -> DataFrame:
    """Score a batch or stream, returning the ``keep`` columns, known label and probability."""
    features = (column.alias(name) for name, column in _feature_columns().items())
    model = PipelineModel.load(model_dir)
    scored = model.transform(reports.select(*keep, _is_serious(), *features))
    probability = vector_to_array("probability")[1]
    return scored.select(*keep, "is_serious", probability.alias("probability"))


def _is_serious() -> Column:
    return expr(
        "CASE serious WHEN 'Yes' THEN true WHEN 'No' THEN false END AS is_serious"
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available before review. Outcomes are excluded to avoid label leakage."""
    return {
        "drug": normalize_text("suspect_drug"),
        "reaction": normalize_text("primary_reaction"),
        "sex": col("patient_sex"),
        "origin": col("country"),
        "age": (floor(plausible_age() / 5) - 10) / 4,
    }

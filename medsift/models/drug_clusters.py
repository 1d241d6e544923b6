"""K-means clustering of drugs by their seriousness and recovery rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, broadcast, col, count, expr, row_number

from medsift.functions.reports import all_not_null
from medsift.operators.tallies import MIN_REPORTS
from medsift.workspace import materialize, materialize_with_metrics

# A drug's profile is its feature vector: the fraction of its reports that meet each condition.
PROFILE_FEATURES = (
    "serious = 'Yes'",
    "is_fatal",
    "is_life_threat",
    "is_hospitalized",
    "is_disabling",
    "patient_recovered",
)
MAX_STARTS = 10
MAX_ITERATIONS = 1000


def cluster_drugs(reports: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the cluster and centroid distance of each drug with over ``MIN_REPORTS`` reports."""
    rates_sql = ", ".join(
        f"count_if({condition}) / count(*)" for condition in PROFILE_FEATURES
    )
    drugs = materialize(
        reports.filter(all_not_null("report_id", "suspect_drug"))
        .groupBy(col("suspect_drug").alias("drug_name"))
        .agg(count("*").alias("num_reports"), expr(f"array({rates_sql}) AS profile"))
        .filter(col("num_reports") > MIN_REPORTS)
    )
    assignments = _assign_clusters(drugs, num_clusters)
    dimensions = range(len(PROFILE_FEATURES))
    centroid = array(*(avg(col("profile")[i]) for i in dimensions))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_distance = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in dimensions
    )
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "drug_name",
        "num_reports",
        "cluster_no",
        f"sqrt({squared_distance}) AS distance",
    )


def _assign_clusters(drugs: DataFrame, num_clusters: int) -> DataFrame:
    """Assign 1-based cluster numbers, leaving no cluster empty given enough distinct profiles."""
    profiles, metrics = materialize_with_metrics(
        drugs.groupBy("profile").agg(count("*").alias("num_drugs")), profiles=count("*")
    )
    if metrics["profiles"] <= num_clusters:
        cluster_no = row_number().over(Window.orderBy("profile")).alias("cluster_no")
        return drugs.join(broadcast(profiles.select("profile", cluster_no)), "profile")
    features = array_to_vector("profile")
    k_means = KMeans(
        k=num_clusters, weightCol="num_drugs", maxIter=MAX_ITERATIONS, tol=1e-3
    )
    for seed in range(MAX_STARTS):
        model = k_means.setSeed(seed).fit(profiles.withColumn("features", features))
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes):
            predictions = model.transform(drugs.withColumn("features", features))
            return predictions.withColumn("cluster_no", col("prediction") + 1)
    raise RuntimeError(
        f"K-means did not converge to non-empty clusters in {MAX_STARTS} starts."
    )

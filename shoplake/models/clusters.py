"""Customer segmentation by k-means on recency, frequency and monetary value (RFM) instead of fixed thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.customers.rfm import compute_rfm_metrics
from shoplake.session import run_concurrently
from shoplake.sources.scratch import materialize_with_metrics

RFM_MEASURES = ("recency", "frequency", "monetary")

# K-means can converge to a poor local optimum, so run this many initializations and keep the best fit.
NUM_INITIALIZATIONS = 3
INIT_STEPS = 3
MAX_ITERATIONS = 100
# Fitting converges when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.005


def rfm_clusters(orders: DataFrame, as_of: date, num_clusters: int = 4) -> DataFrame:
    """Return each customer's RFM metrics and `cluster_no`, numbered from 1 in descending order of spend.

    The metrics are long-tailed, so they are log-transformed and standardized before clustering.
    """
    log_metrics = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_MEASURES
    }
    customers, stats = materialize_with_metrics(
        compute_rfm_metrics(orders, as_of),
        **{f"mean_{name}": F.avg(value) for name, value in log_metrics.items()},
        **{
            f"deviation_{name}": F.stddev_pop(value)
            for name, value in log_metrics.items()
        },
    )
    if not any(stats[f"deviation_{name}"] for name in RFM_MEASURES):
        return customers.withColumn("cluster_no", F.lit(1))

    z_scores = [
        (value - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)
        for name, value in log_metrics.items()
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = _fit_best_model(features_df, num_clusters)
    centroid_spend = [
        center[RFM_MEASURES.index("monetary")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    cluster_no = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, cluster_no.alias("cluster_no")
    )


def _fit_best_model(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest sum of squared distances."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=INIT_STEPS,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = kmeans.fit(features_df)
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
            model,
        )

    return max(
        run_concurrently(features_df.sparkSession, fit, range(NUM_INITIALIZATIONS)),
        key=lambda result: result[:2],
    )[2]

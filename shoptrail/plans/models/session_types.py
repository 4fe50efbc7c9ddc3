"""Session clustering and anomaly detection."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    size,
    sqrt,
)

from shoptrail.functions.lists import ids
from shoptrail.functions.logic import sum_columns
from shoptrail.operators.sessions import (
    ACTION_COUNTS,
    action_counts,
    aggregate_sessions,
    timed_sessions,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_log, create_small_df
from shoptrail.storage.scratch import materialize, resolve_output_folder

MEASURES = ("visit_length", "step_length", *ACTION_COUNTS)

# K-means can converge to a poor local optimum, so keep the best of several runs.
RESTARTS = 3

# Regularizes the covariance so that small changes in a low-variance feature do not look anomalous.
VARIANCE_FLOOR = 0.01


def _fit_centroids(sessions: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means on distinct points weighted by session count, since there are far fewer points than sessions."""
    features = array_to_vector(array(*map(log1p, MEASURES)))
    points = materialize(sessions.groupBy(*MEASURES).count()).select(
        features.alias("features"), "count"
    )
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return sorted(row.features.toArray().tolist() for row in first_rows)
    # Each initialization step finds at least one new candidate centre, and fitting fails if there are too few.
    estimators = [
        KMeans(k=k, initSteps=k, seed=seed, weightCol="count", tol=0.01)
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(
        sessions.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _distance_to(centre: list[float]) -> Column:
    return sqrt(
        sum_columns(
            (log1p(name) - value) ** 2
            for name, value in zip(MEASURES, centre, strict=True)
        )
    )


def cluster_sessions(
    spark: SparkSession, source: str, output: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster timestamped sessions, number the clusters by ascending duration, and save the cluster centres.

    The features are ``ln(1 + x)`` of the session's duration, step count and four action counts.
    """
    sessions = materialize(
        timed_sessions(read_log(spark, source), *action_counts()).select(
            "session_id", *MEASURES
        )
    )
    centres = _fit_centroids(sessions, clusters)
    min_distance = array_min("distances")
    assignments = sessions.withColumn(
        "distances", array(*map(_distance_to, centres)).cast("array<double>")
    ).select(
        "session_id",
        "visit_length",
        "step_length",
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster_id"),
        min_distance.alias("distance"),
    )
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count("*").alias("session_count")
    )
    centres_df = create_small_df(
        spark,
        [(cluster_id, *centre) for cluster_id, centre in enumerate(centres)],
        ", ".join(["cluster_id int", *(f"log_{name} double" for name in MEASURES)]),
    )
    path = f"{resolve_output_folder(spark, output)}/session_cluster_centre"
    centres_df.join(cluster_sizes, "cluster_id", "left").fillna(0).write.mode(
        "overwrite"
    ).parquet(path)
    return assignments


def score_session_anomalies(log: DataFrame) -> DataFrame:
    """Score each session by the Mahalanobis distance of its log-scaled features from the mean.

    The distance accounts for correlated features: a high step count is normal in a long session but anomalous
    in a short one. ``main_reason`` names the feature least explained by the session's other features.
    """
    feature_cols = (*MEASURES, "ordered_products")
    ordered_products = F.sum(greatest(size(ids(col("order_product_ids"))), lit(0)))
    sessions = materialize(
        aggregate_sessions(
            log, *action_counts(), ordered_products.alias("ordered_products")
        ).select("session_id", "user_id", *feature_cols)
    )
    log_features = [log1p(coalesce(name, lit(0))) for name in feature_cols]
    moments = sessions.agg(
        array(*map(avg, log_features)),
        array(*(avg(x * y) for x in log_features for y in log_features)),
    ).first()
    means, second_moments = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    covariance = second_moments.reshape(len(feature_cols), -1) - np.outer(means, means)
    precision = np.linalg.inv(
        covariance + VARIANCE_FLOOR * np.eye(len(feature_cols))
    ).tolist()

    indices = range(len(feature_cols))
    deviation = col("offset")
    weighted_deviation = col("pull")
    conditional_z_scores = array(
        *(F.abs(weighted_deviation[i]) / precision[i][i] ** 0.5 for i in indices)
    )
    return (
        sessions.withColumn(
            "offset", array(*(log_features[i] - float(means[i]) for i in indices))
        )
        .withColumn(
            "pull",
            array(
                *(
                    sum_columns(deviation[i] * row[i] for i in indices)
                    for row in precision
                )
            ),
        )
        .withColumn(
            "anomaly_score",
            sqrt(
                F.abs(
                    sum_columns(deviation[i] * weighted_deviation[i] for i in indices)
                )
            ),
        )
        .withColumn(
            "main_reason",
            lit(list(feature_cols))[
                array_position(conditional_z_scores, array_max(conditional_z_scores))
                - 1
            ],
        )
        .drop("offset", "pull")
    )


def session_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score per session, so analysts can inspect outliers as well as random samples."""
    return score_session_anomalies(read_log(spark, source))

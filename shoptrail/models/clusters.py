"""K-means clustering of sessions by duration and action mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from shoptrail.operators import sessions
from shoptrail.operators.actions import ACTION_TYPES, drop_nulls, action_type_counts
from shoptrail.sources.scratch import materialize

FEATURES = ("visit_length", *(f"{action_type}_actions" for action_type in ACTION_TYPES))


def cluster_sessions(
    actions: DataFrame, num_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Return ``FEATURES`` and ``cluster_id`` for each session that has a start time.

    Clustering uses log-transformed features. Many sessions have identical features, so the model
    is fitted on the distinct feature vectors, weighted by session count.
    """
    session_features = materialize(
        drop_nulls(
            sessions.summarize(actions, *action_type_counts()), "start_time"
        ).select("session_id", *FEATURES)
    )
    if session_features.isEmpty():
        return session_features.withColumn("cluster_id", lit(0))
    feature_vector = array_to_vector(array(*map(log1p, FEATURES))).alias("features")
    weighted_features = materialize(session_features.groupBy(*FEATURES).count())
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=50,
        tol=0.02,
        seed=seed,
    )
    model = kmeans.fit(weighted_features.select(feature_vector, "count"))
    return model.transform(session_features.select("*", feature_vector)).drop(
        "features"
    )


def describe_clusters(clustered_sessions: DataFrame) -> DataFrame:
    """Return each cluster's ``centre`` (the mean of ``ln(1 + feature)``) and session count."""
    return clustered_sessions.groupBy("cluster_id").agg(
        array(*(avg(log1p(name)) for name in FEATURES)).alias("centre"),
        count("*").alias("session_count"),
    )

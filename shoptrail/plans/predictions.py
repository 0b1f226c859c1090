"""Model training and inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    anomalies,
    clusters,
    embeddings,
    next_page,
    payment,
    recommendations,
    returning,
    traffic,
)
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.outputs import write_table
from shoptrail.sources.scratch import resolve_output_path
from shoptrail.sources.tables import read_users


def session_payment_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict whether each session in the last week leads to a payment, using its first minute."""
    path = resolve_output_path(spark, output, "session_payment_model")
    return payment.predict_payments(
        read_actions(spark, source), read_users(spark, source), path
    )


def user_return_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict which users return in the last week, to identify those at risk of churn."""
    path = resolve_output_path(spark, output, "user_return_model")
    return returning.predict_returns(read_actions(spark, source), path)


def next_page_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the top three next pages from the previous two, and count hits in the last week."""
    path = resolve_output_path(spark, output, "next_page_model")
    return next_page.predict_next_pages(read_actions(spark, source), path)


def product_recommendations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ten recommendations per user, excluding products they clicked before the last week."""
    recommendations_df = recommendations.recommend_from_history(
        read_actions(spark, source)
    )
    return write_table(
        recommendations_df,
        resolve_output_path(spark, output, "product_recommendations"),
    )


def hourly_traffic_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast hourly action counts per city for the last week, and compare them with actuals."""
    return traffic.forecast_traffic(read_actions(spark, source))


def session_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group sessions into six clusters, and write the centroids to ``session_cluster_centres``."""
    clustered_df = clusters.cluster_sessions(read_actions(spark, source))
    centroids_df = clusters.describe_clusters(clustered_df)
    write_table(
        centroids_df, resolve_output_path(spark, output, "session_cluster_centres")
    )
    return clustered_df


def product_embeddings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write product embeddings in which products clicked close together have similar vectors."""
    embeddings_df = embeddings.embed_products(read_actions(spark, source))
    return write_table(
        embeddings_df, resolve_output_path(spark, output, "product_embeddings")
    )


def session_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score per session, to detect bots that rate thresholds miss."""
    return anomalies.score_sessions(read_actions(spark, source))

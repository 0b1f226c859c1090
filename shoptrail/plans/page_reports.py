"""Page navigation reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import networks, paths, patterns
from shoptrail.plans.inputs import read_actions


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count page-to-page transitions."""
    return paths.transitions(read_actions(spark, source))


def page_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Report each page's views, entries, exits, bounces and time on page."""
    return paths.compute_engagement(read_actions(spark, source))


def top_page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Find the 100 most common four-page paths, as candidate flows for page tasks."""
    return paths.top_subpaths(read_actions(spark, source))


def frequent_page_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Find sequences of two to four pages that occur in at least 2% of sessions, allowing gaps."""
    return patterns.page_sequences(read_actions(spark, source))


def page_click_depth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each reachable page's click depth from the top entry page via observed transitions."""
    return networks.compute_page_depth(read_actions(spark, source))


def page_payment_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to pay."""
    return networks.compute_page_value(read_actions(spark, source))

"""Approximate reports that trade a small error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import lookalikes, sessions, sketches
from shoptrail.plans.inputs import run_for_tasks, read_actions
from shoptrail.sources.outputs import write_table
from shoptrail.sources.scratch import resolve_output_path


def approx_category_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct sessions and users clicking each category, to within 5%."""
    return sketches.estimate_category_reach(read_actions(spark, source))


def approx_task_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``daily_reach`` sketches and estimate distinct sessions and users per task range."""
    daily_sketches = sketches.build_daily_reach_sketches(read_actions(spark, source))
    daily_reach = write_table(
        daily_sketches, resolve_output_path(spark, output, "daily_reach")
    )
    return run_for_tasks(
        spark,
        source,
        None,
        lambda batch: sketches.estimate_task_reach(daily_reach, batch),
    )


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily percentiles of session duration and depth."""
    return sketches.estimate_session_quantiles(
        sessions.summarize(read_actions(spark, source))
    )


def approx_frequent_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Find keywords that account for at least 0.1% of all searches, with approximate counts."""
    return sketches.find_frequent_keywords(read_actions(spark, source))


def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate pairwise audience overlap between categories, to help choose category filters."""
    return sketches.estimate_category_overlap(read_actions(spark, source))


def approx_lookalike_users(spark: SparkSession, source: str) -> DataFrame:
    """Find five lookalikes per user by similarity of category interests, for audience expansion."""
    return lookalikes.find_nearest_users(read_actions(spark, source))

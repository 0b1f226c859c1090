"""Session reports over the full action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import actions, sampling, sessions, visits
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.tables import read_users

# Bot detection threshold: this many actions in one minute is too fast for a human.
RAPID_FIRE_ACTIONS_PER_MINUTE = 30


def _read_session_summaries(spark: SparkSession, source: str) -> DataFrame:
    return sessions.summarize(read_actions(spark, source))


def activity_by_time_key(spark: SparkSession, source: str) -> DataFrame:
    """Count actions and active sessions per day, hour and minute."""
    return actions.activity_by_time_key(read_actions(spark, source))


def session_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Summarise every session: user, times, depth, keywords searched and categories clicked."""
    return sessions.rollup(read_actions(spark, source))


def session_user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Enrich known users' sessions with user attributes and duration and depth buckets."""
    enriched_df = sessions.join_user_attributes(
        _read_session_summaries(spark, source), read_users(spark, source)
    )
    columns = [
        "session_id",
        "user_id",
        *sessions.USER_ATTRIBUTES,
        "visit_length",
        "step_length",
    ]
    return sessions.with_buckets(enriched_df.select(columns))


def daily_session_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute the joint distribution of session duration and depth for each day."""
    return sessions.compute_daily_histogram(_read_session_summaries(spark, source))


def stratified_session_sample(
    spark: SparkSession, source: str, size: int = 1000
) -> DataFrame:
    """Draw a deterministic sample of sessions, proportionally stratified by day and hour."""
    return sampling.hourly_sample(_read_session_summaries(spark, source), size)


def segment_session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sessions by sex, age decade, profession and city, with all cube subtotals.

    ``rolled_up`` is the grouping id: bits 8, 4, 2 and 1 mark the respective attribute as rolled up.
    """
    return sessions.summarize_segments(
        read_actions(spark, source), read_users(spark, source)
    )


def split_idle_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps over 30 minutes, which would inflate duration."""
    partial_visits = visits.build_partial_visits(
        read_actions(spark, source), "session_id"
    )
    return visits.merge_partial_visits(partial_visits, "session_id")


def concurrent_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for capacity planning."""
    return sessions.compute_hourly_concurrency(_read_session_summaries(spark, source))


def rapid_fire_sessions(
    spark: SparkSession, source: str, per_minute: int = RAPID_FIRE_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Find likely bot sessions, with at least ``per_minute`` actions in a one-minute window."""
    return sessions.find_peak_activity(read_actions(spark, source)).filter(
        col("peak_actions") >= per_minute
    )

"""User reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import networks, users
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.tables import read_users


def user_activity_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Profile every account: recency, frequency, action mix and favourite category."""
    return users.build_profiles(read_actions(spark, source), read_users(spark, source))


def user_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return users.compute_retention(read_actions(spark, source))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts, and new users per day."""
    return users.count_rolling_active_users(read_actions(spark, source))


def time_to_first_payment(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distribution of days to first payment, treating non-payers as right-censored."""
    return users.compute_time_to_first_payment(read_actions(spark, source))


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of users who share sessions, to detect households and shared devices."""
    return networks.account_groups(read_actions(spark, source))

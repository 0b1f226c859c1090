"""Expressions for ratios and for bucketing sessions by duration and depth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Bucket labels with their inclusive upper bounds, in seconds and in actions.
VISIT_BUCKETS = {
    "1s_3s": 3,
    "4s_6s": 6,
    "7s_9s": 9,
    "10s_30s": 30,
    "30s_60s": 60,
    "1m_3m": 180,
    "3m_10m": 600,
    "10m_30m": 1800,
    "30m": None,
}
STEP_BUCKETS = {"1_3": 3, "4_6": 6, "7_9": 9, "10_30": 30, "30_60": 60, "60": None}


def visit_bucket(seconds: str = "visit_length") -> Column:
    """Return a session's duration bucket, or null if the duration is zero or unknown."""
    return _bucket(seconds, VISIT_BUCKETS)


def step_bucket(action_count: str = "step_length") -> Column:
    """Return a session's depth bucket."""
    return _bucket(action_count, STEP_BUCKETS)


def _bucket(value: str, upper_bounds: dict[str, int | None]) -> Column:
    branches = " ".join(
        f"WHEN {value} <= {bound} THEN '{label}'" if bound else f"ELSE '{label}'"
        for label, bound in upper_bounds.items()
    )
    return expr(f"if({value} > 0, CASE {branches} END, NULL)")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio rounded half up to two decimal places, or null if the denominator is zero.

    Integer arithmetic avoids floating-point rounding errors on exact ties such as 29/200.
    """
    return expr(
        f"((200 * {numerator} + {denominator}) div (2 * nullif({denominator}, 0))) / 100"
    )

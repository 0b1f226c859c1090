"""Stratified samples should be proportional to traffic, uniform within each hour and reproducible."""

from collections import Counter, defaultdict

import pytest

from shoptrail.operators import sessions
from shoptrail.plans import session_reports
from shoptrail.plans.common_sql import build_query
from tests.compare import query, rows_of


@pytest.mark.parametrize(
    ("shop", "size"), [("medium", 1000), ("odd", 40), ("odd", 3), ("idle", 9)]
)
def test_hourly_sample_size_matches_quota(spark, request, shop, size):
    source = request.getfixturevalue(shop)
    sessions_by_hour = defaultdict(set)
    start_times_sql = build_query(
        "SELECT session_id, start_time FROM sessions WHERE start_time IS NOT NULL"
    )
    for session_id, start in query(source, start_times_sql):
        sessions_by_hour[start.date(), start.hour].add(session_id)
    daily_counts = Counter(
        day for (day, _), session_ids in sessions_by_hour.items() for _ in session_ids
    )
    sample = session_reports.stratified_session_sample(spark, source, size).collect()
    assert len(sample) == len(sessions_by_hour)
    for day, hour, session_count, quota, sampled_ids in sample:
        session_ids = sessions_by_hour[day, hour]
        assert session_count == len(session_ids)
        assert quota == min(
            len(session_ids),
            len(session_ids) * (size // len(daily_counts)) // daily_counts[day],
        )
        assert (
            sampled_ids == sorted(set(sampled_ids) & session_ids)
            and len(sampled_ids) == quota
        )

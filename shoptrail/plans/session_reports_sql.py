"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.session_reports`."""

from shoptrail.plans.common_sql import build_query

ACTIVITY_BY_TIME_KEY = build_query("""
    SELECT grain, time_key, count(*) AS action_count, count(DISTINCT sid) AS session_count
    FROM (SELECT sid, unnest(['date', 'date_key', 'hour', 'minute']) AS grain,
              unnest([strftime(t, '%Y-%m-%d'), strftime(t, '%Y%m%d'), strftime(t, '%Y-%m-%d_%H'),
                      strftime(t, '%Y%m%d%H%M')]) AS time_key
          FROM actions WHERE t IS NOT NULL)
    GROUP BY 1, 2
""")

SESSION_ROLLUP = build_query("""
    SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
        search_keywords, click_category_ids
    FROM sessions
""")

SESSION_PROFILES = build_query("""
    SELECT session_id, user_id, age, professional, city, sex, visit_length, step_length,
        visit_bucket, step_bucket
    FROM sessions JOIN user_info USING (user_id)
""")

DAILY_HISTOGRAM = build_query("""
    SELECT *, session_count / sum(session_count) OVER (PARTITION BY start_day) AS day_share
    FROM (SELECT CAST(start_time AS DATE) AS start_day,
              coalesce(visit_bucket, 'none') AS visit_bucket, step_bucket, count(*) AS session_count
          FROM sessions WHERE start_time IS NOT NULL GROUP BY 1, 2, 3)
""")

SEGMENT_SUMMARY = build_query("""
    SELECT CAST(grouping(sex, age_decade, professional, city) AS INT) AS rolled_up,
        sex, age_decade, professional, city,
        count(*) AS session_count, count(DISTINCT user_id) AS user_count,
        count(*) FILTER (pay_actions > 0) AS paying_sessions,
        avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
    FROM (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade
          FROM sessions JOIN user_info USING (user_id))
    GROUP BY CUBE (sex, age_decade, professional, city) HAVING count(*) > 0
""")


def numbered_visits_sql(key: str) -> str:
    """Return SQL that adds ``pause`` and ``visit_no`` to the timestamped actions of each key."""
    return f"""
        SELECT *, CAST(1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY {key} ORDER BY t)
            AS INT) AS visit_no
        FROM (SELECT *, date_diff('second', lag(t) OVER (PARTITION BY {key} ORDER BY t), t) AS pause
              FROM actions WHERE {key} IS NOT NULL AND t IS NOT NULL)
    """


SESSION_VISITS = build_query(
    """
    SELECT session_id, visit_no, min(t) AS start_time, max(t) AS end_time,
        date_diff('second', min(t), max(t)) AS visit_length, count(*) AS step_length,
        max(pause) FILTER (pause > 1800) AS idle_before
    FROM visits GROUP BY 1, 2
    """,
    visits=numbered_visits_sql("sid"),
)

HOURLY_CONCURRENCY = build_query(
    """
    SELECT date_trunc('hour', moment) AS hour_start,
        (SELECT count(*) FROM spans WHERE date_trunc('hour', start_time) = hour_start) AS started,
        open_sessions AS peak_open, moment AS peak_time
    FROM loads
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY open_sessions DESC, moment) = 1
    """,
    spans="SELECT start_time, end_time FROM sessions WHERE start_time IS NOT NULL",
    moments="""
    SELECT start_time AS moment FROM spans UNION SELECT date_trunc('hour', start_time) FROM spans
    """,
    loads="""
    SELECT moment, count(*) AS open_sessions
    FROM moments JOIN spans ON moment BETWEEN start_time AND end_time GROUP BY moment
    """,
)

RAPID_FIRE_SESSIONS = build_query("""
    SELECT session_id, max(burst) AS peak_actions, first(t ORDER BY burst DESC, t) AS peak_start,
        count(*) AS timed_actions, count(click_category_id) AS click_count
    FROM (SELECT *, count(*) OVER (PARTITION BY sid ORDER BY t
              RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS burst
          FROM actions WHERE sid IS NOT NULL AND t IS NOT NULL)
    GROUP BY session_id HAVING max(burst) >= 30
""")

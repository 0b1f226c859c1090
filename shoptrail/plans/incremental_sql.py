"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.incremental`."""

from shoptrail.plans.common_sql import CATEGORY_COUNTS, build_query

SESSION_SUMMARIES = build_query("""
    SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
        order_actions, pay_actions
    FROM sessions
""")

CATEGORY_DAYS = build_query(f"""
    SELECT CAST(t AS DATE) AS action_day, category_id, {CATEGORY_COUNTS},
        count(*) FILTER (action_date > CAST(t AS DATE)) AS late_count,
        max(action_date) AS last_filed
    FROM mentions WHERE t IS NOT NULL AND action_date IS NOT NULL GROUP BY 1, 2
""")

"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.session_tasks`."""

from shoptrail.operators.sessions import BUCKET_COUNT_COLUMNS
from shoptrail.plans.audiences_sql import BUCKETS_PER_TASK
from shoptrail.plans.common_sql import ratio_sql, build_query

SESSION_ANALYSIS_DIGEST = build_query("""
    SELECT c.task_id,
        (SELECT count(*) FROM selected WHERE task_id = c.task_id) AS session_count,
        (SELECT CAST(coalesce(sum(quota), 0) AS BIGINT) FROM quotas WHERE task_id = c.task_id)
            AS sampled_sessions,
        c.* EXCLUDE (task_id),
        coalesce(session_rank, 0) AS session_rank, session_id, s.click_count AS session_clicks
    FROM top_categories c LEFT JOIN top_sessions s USING (task_id, category_id)
    WHERE c.task_id = (SELECT min(task_id) FROM session_tasks)
""")

_RATIOS = ", ".join(
    f"{ratio_sql(name, 'session_count')} AS {name}_ratio"
    for name in BUCKET_COUNT_COLUMNS
)

SESSION_STATS = build_query(
    f"SELECT task_id, session_count, {_RATIOS} FROM buckets", buckets=BUCKETS_PER_TASK
)

TOP_CATEGORIES = build_query("SELECT * FROM top_categories")

TOP_CATEGORY_SESSIONS = build_query("SELECT * FROM top_sessions")

TOP_SESSION_DETAILS = build_query(
    "SELECT * FROM audience_details SEMI JOIN top_sessions USING (task_id, session_id)"
)

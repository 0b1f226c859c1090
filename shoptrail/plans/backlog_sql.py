"""DuckDB reference queries for :mod:`shoptrail.plans.backlog`."""

from shoptrail.plans.common_sql import build_query

TASK_OUTCOMES = build_query("""
    SELECT task_id,
        CASE WHEN task_status = 'done' THEN 'skipped'
             WHEN problem IS NOT NULL THEN 'rejected' ELSE 'completed' END AS outcome,
        CASE WHEN outcome = 'completed' AND task_type = 'session'
            THEN (SELECT count(*) FROM selected WHERE task_id = tasks.task_id) END AS session_count,
        CASE WHEN outcome = 'completed' AND task_type = 'page' THEN (
            SELECT count(*) FROM task_paths p
            SEMI JOIN steps s
                ON s.task_id = p.task_id AND from_page = page_id AND to_page = next_page
            WHERE p.task_id = tasks.task_id) END AS matched_transitions
    FROM tasks
""")

CONTROL_TOTALS = build_query(
    """
    SELECT task_id, table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
        CAST(sum(CASE WHEN totalled THEN coalesce(total, 0) END) AS BIGINT) AS control_total
    FROM tasks JOIN kinds USING (task_type) LEFT JOIN delivered USING (task_id, table_name)
    WHERE problem IS NULL AND task_status IS DISTINCT FROM 'done' GROUP BY 1, 2
    """,
    kinds="""
    FROM (VALUES ('session', 'session_aggr_stat', true), ('session', 'session_detail', false),
        ('session', 'session_random_extract', false), ('session', 'top10_category', true),
        ('session', 'top10_category_session', true), ('page', 'page_conversion', true)
    ) AS named(task_type, table_name, totalled)
    """,
    delivered="""
    SELECT task_id, 'session_aggr_stat' AS table_name, 1 AS n, 0 AS total FROM session_tasks
    UNION ALL SELECT task_id, 'session_aggr_stat', 0, 1 FROM selected
    UNION ALL SELECT task_id, 'session_random_extract', quota, 0 FROM quotas
    UNION ALL SELECT task_id, 'session_detail', 1, 0
        FROM audience_details SEMI JOIN top_sessions USING (task_id, session_id)
    UNION ALL SELECT task_id, 'top10_category', 1, click_count FROM top_categories
    UNION ALL SELECT task_id, 'top10_category_session', 1, click_count FROM top_sessions
    UNION ALL SELECT task_id, 'page_conversion', 1, split_count FROM conversions
    """,
)

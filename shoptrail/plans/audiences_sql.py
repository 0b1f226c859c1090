"""DuckDB reference queries for :mod:`shoptrail.plans.audiences`."""

from shoptrail.functions.measures import STEP_BUCKETS, VISIT_BUCKETS
from shoptrail.plans.common_sql import IN_DATE_RANGE, build_query

TASK_PARAMETERS = build_query("""
    SELECT task_id, start_date, end_date, start_age, end_age, professionals, cities,
        wanted_sex AS sex, keywords, category_ids, flow AS target_page_flow, problem
    FROM tasks
""")

ACTIONS_IN_RANGE = build_query(
    f"SELECT task_id, a.* FROM user_visit_action a JOIN tasks ON {IN_DATE_RANGE} WHERE problem IS NULL"
)


def _filtered_sessions_sql(condition: str) -> str:
    return build_query(f"""
        SELECT task_id, session_id, user_id, start_time, visit_length, step_length
        FROM judged WHERE passes[2] AND {condition}
    """)


SELECTED_SESSIONS = _filtered_sessions_sql("list_bool_and(passes)")
SESSIONS_BY_AGE = _filtered_sessions_sql("passes[3]")
SESSIONS_BY_PROFESSION = _filtered_sessions_sql("passes[4]")
SESSIONS_BY_CITY = _filtered_sessions_sql("passes[5]")
SESSIONS_BY_SEX = _filtered_sessions_sql("passes[6]")
SESSIONS_BY_KEYWORD = _filtered_sessions_sql("passes[7]")
SESSIONS_BY_CATEGORY = _filtered_sessions_sql("passes[8]")

FILTER_ATTRITION = build_query(
    """
    SELECT task_id, stage, filter_name,
        count(*) FILTER (passes[stage]) AS passing_alone,
        count(*) FILTER (list_bool_and(passes[1:stage])) AS remaining
    FROM stages LEFT JOIN judged USING (task_id) GROUP BY 1, 2, 3
    """,
    stages="""
    SELECT task_id, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS stage,
        unnest(['date_range', 'known_user', 'age', 'professionals', 'cities', 'sex', 'keywords',
                'categories']) AS filter_name
    FROM session_tasks
    """,
)

AUDIENCE_ACTIONS = build_query("SELECT * FROM audience_details")

_BUCKET_COUNTS = ", ".join(
    f"count(*) FILTER ({measure}_bucket = '{label}') AS {measure}_length_{label}"
    for measure, labels in (("visit", VISIT_BUCKETS), ("step", STEP_BUCKETS))
    for label in labels
)
BUCKETS_PER_TASK = f"""
    SELECT task_id, count(session_id) AS session_count, {_BUCKET_COUNTS}
    FROM session_tasks LEFT JOIN selected USING (task_id) GROUP BY task_id
"""

SESSION_HISTOGRAM = build_query(BUCKETS_PER_TASK)

SAMPLE_QUOTAS = build_query("SELECT * FROM quotas")

CATEGORY_COUNTS = build_query("SELECT * FROM audience_counts")

TOP_CATEGORY_CLICKS = build_query("SELECT * FROM top_category_clicks")

CATEGORY_LIFT = build_query(
    """
    SELECT *, (click_count / nullif(sum(click_count) OVER task, 0))
        / (range_clicks / sum(range_clicks) OVER task) AS lift
    FROM clicks WINDOW task AS (PARTITION BY task_id)
    """,
    clicks=f"""
    SELECT t.task_id, click_category_id AS category_id, count(s.session_id) AS click_count,
        count(*) AS range_clicks
    FROM actions JOIN session_tasks t ON {IN_DATE_RANGE}
    LEFT JOIN selected s ON s.task_id = t.task_id AND s.session_id = sid
    WHERE sid IS NOT NULL AND click_category_id IS NOT NULL GROUP BY 1, 2
    """,
)

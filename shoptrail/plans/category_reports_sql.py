"""DuckDB reference queries for :mod:`shoptrail.plans.category_reports`."""

from shoptrail.plans.common_sql import CATEGORY_COUNTS, CATEGORY_ORDER, build_query
from shoptrail.plans.session_reports_sql import RAPID_FIRE_SESSIONS

CATEGORY_MENTIONS = build_query(
    "SELECT sid AS session_id, user_id, t AS action_time, kind, category_id FROM mentions"
)

CATEGORY_RANKING = build_query(f"""
    SELECT category_id, CAST(row_number() OVER (ORDER BY {CATEGORY_ORDER}) AS INT) AS category_rank,
        click_count, order_count, pay_count
    FROM (SELECT category_id, {CATEGORY_COUNTS} FROM mentions GROUP BY 1)
""")

ROBOT_FREE_RANKING = build_query(
    f"""
    SELECT category_id, CAST(row_number() OVER (ORDER BY {CATEGORY_ORDER}) AS INT) AS category_rank,
        * EXCLUDE (category_id)
    FROM (SELECT category_id, {CATEGORY_COUNTS} FROM by_people GROUP BY 1)
    JOIN (SELECT category_id, category_rank AS overall_rank, click_count AS overall_clicks
          FROM overall) USING (category_id)
    """,
    overall=CATEGORY_RANKING,
    robots=RAPID_FIRE_SESSIONS,
    by_people="""
    SELECT category_id, CASE WHEN peak_actions IS NULL THEN kind END AS kind
    FROM mentions LEFT JOIN robots USING (session_id)
    """,
)

_CLICKS = """
    SELECT session_id, click_category_id AS category_id, count(*) AS click_count
    FROM actions WHERE sid IS NOT NULL AND click_category_id IS NOT NULL GROUP BY 1, 2
"""

SESSION_CATEGORY_CLICKS = build_query(_CLICKS)

LEADING_SESSIONS = build_query(
    """
    SELECT category_id,
        CAST(row_number() OVER (category ORDER BY click_count DESC, session_id) AS INT)
            AS session_rank,
        session_id, click_count, click_count / sum(click_count) OVER category AS click_share
    FROM clicks WINDOW category AS (PARTITION BY category_id) QUALIFY session_rank <= 5
    """,
    clicks=_CLICKS,
)

DAILY_TOP_CATEGORIES = build_query(
    """
    SELECT today.*, yesterday.category_rank AS previous_rank
    FROM ranked today LEFT JOIN ranked yesterday
        ON yesterday.category_id = today.category_id
        AND yesterday.action_date = today.action_date - 1
    WHERE today.category_rank <= 10
    """,
    ranked=f"""
    SELECT action_date,
        CAST(row_number() OVER (PARTITION BY action_date ORDER BY {CATEGORY_ORDER}) AS INT)
            AS category_rank,
        * EXCLUDE (action_date)
    FROM (SELECT action_date, category_id, {CATEGORY_COUNTS}
          FROM mentions WHERE action_date IS NOT NULL GROUP BY 1, 2)
    """,
)

SEGMENT_TOP_CATEGORIES = build_query(
    f"""
    SELECT attribute, attribute_value,
        CAST(row_number() OVER (
            PARTITION BY attribute, attribute_value ORDER BY {CATEGORY_ORDER}) AS INT)
            AS category_rank,
        category_id, click_count, order_count, pay_count
    FROM (SELECT attribute, attribute_value, category_id, {CATEGORY_COUNTS}
          FROM credited WHERE attribute_value IS NOT NULL GROUP BY 1, 2, 3)
    QUALIFY category_rank <= 10
    """,
    credited="""
    SELECT category_id, kind, unnest(['professional', 'city', 'sex']) AS attribute,
        unnest([professional, city, sex]) AS attribute_value
    FROM mentions JOIN sessions s USING (session_id) JOIN user_info u ON u.user_id = s.user_id
    """,
)

CATEGORY_FUNNEL = build_query(
    """
    SELECT category_id, count(*) AS clicked_sessions, count(ordered) AS ordered_sessions,
        count(paid) AS paid_sessions, ordered_sessions / clicked_sessions AS order_rate,
        paid_sessions / nullif(ordered_sessions, 0) AS pay_rate
    FROM clicks LEFT JOIN orders USING (sid, category_id)
        LEFT JOIN payments USING (sid, category_id)
    GROUP BY category_id
    """,
    clicks="""
    SELECT sid, category_id, min(t) AS clicked FROM mentions
    WHERE kind = 'click' AND sid IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
    """,
    orders="""
    SELECT sid, category_id, min(t) AS ordered FROM mentions JOIN clicks USING (sid, category_id)
    WHERE kind = 'order' AND t >= clicked GROUP BY 1, 2
    """,
    payments="""
    SELECT sid, category_id, min(t) AS paid FROM mentions JOIN orders USING (sid, category_id)
    WHERE kind = 'pay' AND t >= ordered GROUP BY 1, 2
    """,
)

CATEGORY_AFFINITY = build_query(
    """
    SELECT a.category_id AS category_a, b.category_id AS category_b,
        a.reach AS sessions_a, b.reach AS sessions_b, count(*) AS shared_sessions,
        count(*) * (SELECT count(DISTINCT session_id) FROM clicks) / (a.reach * b.reach) AS lift
    FROM reaching a JOIN reaching b USING (session_id)
    WHERE a.category_id < b.category_id GROUP BY 1, 2, 3, 4
    """,
    clicks=_CLICKS,
    reaching="SELECT *, count(*) OVER (PARTITION BY category_id) AS reach FROM clicks",
)

"""DuckDB batch queries that compute the streaming jobs' final results from the static tables."""

from shoptrail.functions.measures import STEP_BUCKETS, VISIT_BUCKETS
from shoptrail.plans.common_sql import (
    CATEGORY_COUNTS,
    CATEGORY_ORDER,
    build_query,
    parse_timestamp_sql,
)
from shoptrail.plans.ingest_sql import PARSED_FEED
from shoptrail.plans.product_reports_sql import order_lines_sql
from shoptrail.plans.session_reports_sql import numbered_visits_sql

HOURLY_DELIVERIES = f"""
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS messages,
        count(*) FILTER (status = 'accepted') AS accepted,
        count(*) FILTER (status = 'bad_fields') AS bad_fields,
        count(*) FILTER (status = 'bad_number') AS bad_number,
        count(*) FILTER (status = 'accepted' AND t IS NULL) AS untimed,
        count(*) FILTER (received_at > t + INTERVAL 3600 SECOND) AS late
    FROM (SELECT *, {parse_timestamp_sql("action_time")} AS t FROM ({PARSED_FEED}))
    JOIN (SELECT DISTINCT message_id, received_at FROM action_feed) USING (message_id)
    GROUP BY 1
"""

MINUTE_ACTIVITY = build_query("""
    SELECT strftime(t, '%Y%m%d%H%M') AS minute_key, count(*) AS action_count,
        count(keyword) AS search_actions, count(click_category_id) AS click_actions,
        count(order_category_ids) AS order_actions, count(pay_category_ids) AS pay_actions
    FROM actions WHERE t IS NOT NULL GROUP BY 1
""")

SESSION_COUNTERS = build_query(
    f"""
    SELECT 'total' AS measure, 'all' AS bucket, count(*) AS session_count FROM known
    UNION ALL SELECT 'visit_length', label, count(session_id)
    FROM (SELECT unnest({list(VISIT_BUCKETS)}) AS label) LEFT JOIN known ON visit_bucket = label
    GROUP BY label
    UNION ALL SELECT 'step_length', label, count(session_id)
    FROM (SELECT unnest({list(STEP_BUCKETS)}) AS label) LEFT JOIN known ON step_bucket = label
    GROUP BY label
    """,
    known="SELECT * FROM sessions SEMI JOIN user_info USING (user_id)",
)

HOURLY_TOP_CATEGORIES = build_query(
    f"""
    SELECT window_start,
        CAST(row_number() OVER (PARTITION BY window_start ORDER BY {CATEGORY_ORDER}) AS INT)
            AS category_rank,
        category_id, click_count, order_count, pay_count
    FROM (SELECT window_start, category_id, {CATEGORY_COUNTS} FROM periods GROUP BY 1, 2)
    QUALIFY category_rank <= 10
    """,
    periods="""
    SELECT category_id, kind, date_trunc('minute', t)
        - to_minutes(minute(t) % 10 + unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM mentions WHERE t IS NOT NULL
    """,
)

PAGE_CONVERSION = build_query("SELECT * EXCLUDE (page_split) FROM conversions")

USER_VISITS = build_query(
    """
    SELECT user_id, min(t) AS start_time, max(t) AS end_time, count(*) AS step_length,
        count(pay_category_ids) AS pay_actions
    FROM visits GROUP BY user_id, visit_no
    """,
    visits=numbered_visits_sql("user_id"),
)

UNPAID_ORDERS = build_query(
    """
    SELECT user_id, order_time, product_id, order_time + INTERVAL 1800 SECOND AS due_time
    FROM lines WHERE pay_time IS NULL
    """,
    lines=order_lines_sql(1800),
)

"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.user_reports`."""

from shoptrail.plans.common_sql import build_query

USER_PROFILES = build_query(
    """
    SELECT u.user_id, count(DISTINCT sid) AS session_count, count(a.user_id) AS action_count,
        count(keyword) AS search_actions, count(click_category_id) AS click_actions,
        count(order_category_ids) AS order_actions, count(pay_category_ids) AS pay_actions,
        min(t) AS first_time, max(t) AS last_time, count(DISTINCT CAST(t AS DATE)) AS active_days,
        min(category_id) AS favourite_category_id
    FROM user_info u
    LEFT JOIN actions a ON a.user_id = u.user_id LEFT JOIN favourites f ON f.user_id = u.user_id
    GROUP BY u.user_id
    """,
    favourites="""
    SELECT user_id, category_id FROM mentions WHERE kind = 'click' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
    """,
)

_ACTIVE_DAYS = """
    SELECT user_id, action_date, min(action_date) OVER (PARTITION BY user_id) AS cohort_date
    FROM actions WHERE user_id IS NOT NULL AND action_date IS NOT NULL GROUP BY 1, 2
"""

USER_RETENTION = build_query(
    """
    SELECT cohort_date, CAST(action_date - cohort_date AS INT) AS days_after, cohort_size,
        count(*) AS active_users, count(*) / cohort_size AS retention
    FROM active JOIN cohorts USING (cohort_date) GROUP BY 1, 2, 3
    """,
    active=_ACTIVE_DAYS,
    cohorts="SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY 1",
)

ROLLING_ACTIVE_USERS = build_query(
    """
    SELECT today AS action_date,
        count(DISTINCT user_id) FILTER (cohort_date = today) AS new_users,
        count(DISTINCT user_id) FILTER (a.action_date = today) AS users_1d,
        count(DISTINCT user_id) FILTER (a.action_date > today - 7) AS users_7d,
        count(DISTINCT user_id) AS users_28d
    FROM (SELECT DISTINCT action_date AS today FROM active)
    JOIN active a ON a.action_date BETWEEN today - 27 AND today GROUP BY today
    """,
    active=_ACTIVE_DAYS,
)

LINKED_ACCOUNTS = build_query(
    "SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1",
    members="SELECT DISTINCT sid, user_id FROM actions WHERE user_id IS NOT NULL",
    links="SELECT DISTINCT a.user_id a, b.user_id b FROM members a JOIN members b USING (sid)",
    reachable="""
    SELECT user_id, user_id AS other FROM members
    UNION SELECT user_id, b FROM reachable JOIN links ON a = other
    """,
)

TIME_TO_FIRST_PAYMENT = build_query(
    """
    SELECT *, 1 - product(1 - first_payers / waiting_users) OVER (ORDER BY wait_days) AS paid_share
    FROM (SELECT wait_days,
              (SELECT count(*) FROM waits longer WHERE longer.wait_days >= waits.wait_days)
                  AS waiting_users,
              count(paid) AS first_payers, count(*) - count(paid) AS unpaid_users
          FROM waits GROUP BY 1)
    """,
    counted="SELECT * FROM actions WHERE user_id IS NOT NULL AND action_date IS NOT NULL",
    waits="""
    SELECT min(action_date) FILTER (pay_category_ids IS NOT NULL) AS paid,
        CAST(coalesce(paid, (SELECT max(action_date) FROM counted)) - min(action_date) AS INT)
            AS wait_days
    FROM counted GROUP BY user_id
    """,
)

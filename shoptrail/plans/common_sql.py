"""SQL helpers and common table expressions (CTEs) shared by the DuckDB reference queries."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string as a date, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN try_cast({expr} AS TIMESTAMP) END"""


def ids(expr: str) -> str:
    """Return SQL that parses comma-separated ids into an array, skipping invalid tokens."""
    return rf"""CAST(list_filter(string_split({expr}, ','),
        lambda token: regexp_full_match(token, '\d{{1,18}}')) AS BIGINT[])"""


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio, rounded half up to two decimal places."""
    return f"CAST((200 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) AS DOUBLE) / 100"


def _parameter_sql(key: str) -> str:
    return f"nullif(json_extract_string(params, '$.{key}[0]'), '')"


def _words(key: str) -> str:
    return f"list_filter(string_split({_parameter_sql(key)}, ','), lambda token: token <> '')"


def _age_parameter_sql(key: str) -> str:
    expr = _parameter_sql(key)
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{1,9}}') THEN try_cast({expr} AS INT) END"


CATEGORY_COUNTS = """
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
"""
CATEGORY_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"
IN_DATE_RANGE = "date >= first_date AND (last_date IS NULL OR date <= last_date)"

_SESSION_AGGREGATES = """
    min(user_id) AS user_id, min(t) AS start_time, max(t) AS end_time,
    date_diff('second', min(t), max(t)) AS visit_length, count(*) AS step_length,
    CASE WHEN visit_length BETWEEN 1 AND 3 THEN '1s_3s'
         WHEN visit_length BETWEEN 4 AND 6 THEN '4s_6s'
         WHEN visit_length BETWEEN 7 AND 9 THEN '7s_9s'
         WHEN visit_length BETWEEN 10 AND 30 THEN '10s_30s'
         WHEN visit_length BETWEEN 31 AND 60 THEN '30s_60s'
         WHEN visit_length BETWEEN 61 AND 180 THEN '1m_3m'
         WHEN visit_length BETWEEN 181 AND 600 THEN '3m_10m'
         WHEN visit_length BETWEEN 601 AND 1800 THEN '10m_30m'
         WHEN visit_length > 1800 THEN '30m' END AS visit_bucket,
    CASE WHEN step_length <= 3 THEN '1_3' WHEN step_length <= 6 THEN '4_6'
         WHEN step_length <= 9 THEN '7_9' WHEN step_length <= 30 THEN '10_30'
         WHEN step_length <= 60 THEN '30_60' ELSE '60' END AS step_bucket,
    list_sort(coalesce(list(DISTINCT keyword) FILTER (keyword IS NOT NULL), []))
        AS search_keywords,
    list_sort(coalesce(
        list(DISTINCT click_category_id) FILTER (click_category_id IS NOT NULL), []))
        AS click_category_ids,
    count(order_category_ids) AS order_actions, count(pay_category_ids) AS pay_actions
"""

_SHARED_CTES = f"""
actions AS (
    SELECT *, {parse_date_sql("date")} AS action_date, {parse_timestamp_sql("action_time")} AS t,
        nullif(session_id, '') AS sid, nullif(search_keyword, '') AS keyword
    FROM user_visit_action
),
mentions AS (
    SELECT *, 'click' AS kind, click_category_id AS category_id
    FROM actions WHERE click_category_id IS NOT NULL
    UNION ALL SELECT *, 'order', unnest({ids("order_category_ids")}) FROM actions
    UNION ALL SELECT *, 'pay', unnest({ids("pay_category_ids")}) FROM actions
),
ordered_products AS (SELECT *, unnest({ids("order_product_ids")}) AS product_id FROM actions),
paid_products AS (SELECT *, unnest({ids("pay_product_ids")}) AS product_id FROM actions),
sessions AS (
    SELECT session_id, {_SESSION_AGGREGATES} FROM actions WHERE sid IS NOT NULL GROUP BY session_id
),
views AS (
    SELECT session_id, date, t, page_id FROM actions
    WHERE sid IS NOT NULL AND t IS NOT NULL AND page_id IS NOT NULL
),
paths AS (
    SELECT session_id, t, page_id, row_number() OVER path AS place,
        lead(page_id) OVER path AS next_page, lead(t) OVER path AS next_t
    FROM views WINDOW path AS (PARTITION BY session_id ORDER BY t, page_id)
),
task_documents AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' AND len(list_filter(
            json_type(document, '$.*'), lambda kind: kind <> 'ARRAY')) = 0
        THEN document END AS params
    FROM (SELECT *, CASE WHEN json_valid(task_param) THEN task_param END AS document
          FROM analysis_task)
),
tasks AS (
    SELECT task_id, task_type, task_status,
        {_parameter_sql("startDate")} AS first_date, {_parameter_sql("endDate")} AS last_date,
        {parse_date_sql("first_date")} AS start_date, {parse_date_sql("last_date")} AS end_date,
        {_age_parameter_sql("startAge")} AS start_age, {_age_parameter_sql("endAge")} AS end_age,
        {_words("professionals")} AS professionals, {_words("cities")} AS cities,
        {_parameter_sql("sex")} AS wanted_sex, {_words("keywords")} AS keywords,
        {ids(_parameter_sql("categoryIds"))} AS category_ids,
        {ids(_parameter_sql("targetPageFlow"))} AS flow,
        CASE WHEN params IS NULL THEN 'bad_json'
             WHEN task_type IS NULL OR task_type NOT IN ('session', 'page') THEN 'bad_type'
             WHEN start_date IS NULL THEN 'bad_start_date'
             WHEN last_date IS NOT NULL AND end_date IS NULL THEN 'bad_end_date'
             WHEN {_parameter_sql("startAge")} IS NOT NULL AND start_age IS NULL
               OR {_parameter_sql("endAge")} IS NOT NULL AND end_age IS NULL THEN 'bad_age'
             WHEN task_type = 'page' AND coalesce(len(flow), 0) < 2 THEN 'short_flow'
        END AS problem
    FROM task_documents
),
session_tasks AS (SELECT * FROM tasks WHERE problem IS NULL AND task_type = 'session'),
page_tasks AS (SELECT * FROM tasks WHERE problem IS NULL AND task_type = 'page'),
judged AS (
    SELECT s.*, [
        true,
        u.user_id IS NOT NULL,
        start_age IS NULL OR end_age IS NULL OR coalesce(age BETWEEN start_age AND end_age, false),
        professionals IS NULL OR coalesce(list_contains(professionals, professional), false),
        cities IS NULL OR coalesce(list_contains(cities, city), false),
        wanted_sex IS NULL OR coalesce(sex = wanted_sex, false),
        keywords IS NULL OR list_has_any(keywords, search_keywords),
        category_ids IS NULL OR list_has_any(category_ids, click_category_ids)] AS passes
    FROM (SELECT task_id, session_id, {_SESSION_AGGREGATES}
          FROM actions JOIN session_tasks ON {IN_DATE_RANGE}
          WHERE sid IS NOT NULL GROUP BY task_id, session_id) s
    JOIN session_tasks USING (task_id) LEFT JOIN user_info u ON u.user_id = s.user_id
),
selected AS (SELECT * FROM judged WHERE list_bool_and(passes)),
audiences AS (
    SELECT task_id, session_id, first_date, last_date
    FROM selected JOIN session_tasks USING (task_id)
),
audience_mentions AS (SELECT * FROM mentions JOIN audiences USING (session_id) WHERE {IN_DATE_RANGE}),
audience_details AS (
    SELECT task_id, a.* EXCLUDE (date, city_id)
    FROM user_visit_action a JOIN audiences USING (session_id) WHERE {IN_DATE_RANGE}
),
audience_counts AS (
    SELECT task_id, category_id, {CATEGORY_COUNTS} FROM audience_mentions GROUP BY 1, 2
),
top_categories AS (
    SELECT task_id,
        CAST(row_number() OVER (PARTITION BY task_id ORDER BY {CATEGORY_ORDER}) AS INT)
            AS category_rank,
        * EXCLUDE (task_id)
    FROM audience_counts QUALIFY category_rank <= 10
),
top_category_clicks AS (
    SELECT task_id, category_id, session_id, count(*) AS click_count
    FROM audience_mentions SEMI JOIN top_categories USING (task_id, category_id)
    WHERE kind = 'click' GROUP BY 1, 2, 3
),
top_sessions AS (
    SELECT task_id, category_id,
        CAST(row_number() OVER (
            PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS INT)
            AS session_rank,
        session_id, click_count
    FROM top_category_clicks QUALIFY session_rank <= 5
),
quotas AS (
    SELECT *, CAST(least(session_count,
        session_count * (100 // count(DISTINCT start_day) OVER (PARTITION BY task_id))
        // sum(session_count) OVER (PARTITION BY task_id, start_day)) AS BIGINT) AS quota
    FROM (SELECT task_id, CAST(start_time AS DATE) AS start_day,
              CAST(hour(start_time) AS INT) AS start_hour, count(*) AS session_count
          FROM selected WHERE start_time IS NOT NULL GROUP BY 1, 2, 3)
),
task_paths AS (
    SELECT task_id, session_id, t, page_id, lead(page_id) OVER (
        PARTITION BY task_id, session_id ORDER BY t, page_id) AS next_page
    FROM views JOIN page_tasks ON {IN_DATE_RANGE}
),
steps AS (
    SELECT task_id, CAST(step AS INT) AS step, flow[step] AS from_page, flow[step + 1] AS to_page
    FROM (SELECT *, unnest(range(1, len(flow))) AS step FROM page_tasks)
),
conversions AS (
    SELECT s.*, from_page || '_' || to_page AS page_split,
        count(*) FILTER (next_page = to_page) AS split_count, count(page_id) AS from_views,
        {ratio_sql("split_count", "from_views")} AS convert_rate
    FROM steps s LEFT JOIN task_paths p ON p.task_id = s.task_id AND page_id = from_page
    GROUP BY 1, 2, 3, 4
)"""


def build_query(select_sql: str, **ctes: str) -> str:
    """Prefix a query with the shared CTEs and any extra CTEs passed as keyword arguments."""
    extra_ctes = "".join(f",\n{name} AS ({body})" for name, body in ctes.items())
    return f"WITH RECURSIVE {_SHARED_CTES}{extra_ctes}\n{select_sql}"

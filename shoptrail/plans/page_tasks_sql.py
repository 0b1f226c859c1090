"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.page_tasks`."""

from shoptrail.plans.common_sql import IN_DATE_RANGE, ratio_sql, build_query

FIRST_TASK_CONVERSION = build_query(
    "SELECT * FROM conversions WHERE task_id = (SELECT min(task_id) FROM page_tasks)"
)

CONVERSION_RATES = build_query("SELECT * FROM conversions")

FLOW_MATCHES = build_query("""
    SELECT task_id, session_id, page_id || '_' || next_page AS page_split, count(*) AS split_count
    FROM task_paths p
    WHERE EXISTS (
        FROM steps s WHERE s.task_id = p.task_id AND from_page = page_id AND to_page = next_page)
    GROUP BY 1, 2, 3
""")

DAILY_CONVERSION = build_query(f"""
    SELECT s.task_id, step, CAST(t AS DATE) AS view_day, from_page, to_page,
        count(*) AS from_views, count(*) FILTER (next_page = to_page) AS split_count,
        {ratio_sql("split_count", "from_views")} AS convert_rate
    FROM steps s JOIN task_paths p ON p.task_id = s.task_id AND page_id = from_page
    GROUP BY 1, 2, 3, 4, 5
""")

ORDERED_FUNNEL = build_query(
    """
    SELECT task_id, CAST(stage AS INT) AS stage, flow[stage] AS page_id,
        count(*) FILTER (regexp_matches(path, '<' || array_to_string(flow[1:stage], '>.*<') || '>'))
            AS reached_sessions,
        count(*) FILTER (contains(path, '<' || array_to_string(flow[1:stage], '><') || '>'))
            AS direct_sessions
    FROM stages LEFT JOIN spelled USING (task_id) GROUP BY 1, 2, 3
    """,
    stages="SELECT task_id, flow, unnest(range(1, len(flow) + 1)) AS stage FROM page_tasks",
    spelled="""
    SELECT task_id, string_agg('<' || page_id || '>', '' ORDER BY t, page_id) AS path
    FROM task_paths GROUP BY task_id, session_id
    """,
)

FLOW_DROPOFFS = build_query(
    """
    SELECT *, CAST(row_number() OVER (PARTITION BY task_id, step
            ORDER BY move_count DESC, next_page NULLS FIRST) AS INT) AS dropoff_rank
    FROM onward WHERE next_page IS DISTINCT FROM to_page QUALIFY dropoff_rank <= 5
    """,
    onward="""
    SELECT s.*, next_page, count(*) AS move_count,
        count(*) / sum(count(*)) OVER (PARTITION BY s.task_id, step) AS share
    FROM steps s JOIN task_paths p ON p.task_id = s.task_id AND page_id = from_page
    GROUP BY 1, 2, 3, 4, 5
    """,
)

SEGMENT_CONVERSION = build_query(
    f"""
    SELECT s.*, attribute, attribute_value, count(*) FILTER (next_page = to_page) AS split_count,
        count(*) AS from_views, {ratio_sql("split_count", "from_views")} AS convert_rate
    FROM task_paths p JOIN segments USING (task_id, session_id)
    JOIN steps s ON s.task_id = p.task_id AND page_id = from_page
    WHERE attribute_value IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
    """,
    segments=f"""
    SELECT task_id, session_id, unnest(['professional', 'city', 'sex']) AS attribute,
        unnest([professional, city, sex]) AS attribute_value
    FROM (SELECT task_id, session_id, min(user_id) AS user_id
          FROM actions JOIN page_tasks ON {IN_DATE_RANGE} GROUP BY 1, 2)
    JOIN user_info USING (user_id)
    """,
)

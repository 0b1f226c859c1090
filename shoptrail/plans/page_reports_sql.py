"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.page_reports`."""

from shoptrail.plans.common_sql import build_query

PAGE_TRANSITIONS = build_query("""
    SELECT page_id AS from_page, next_page AS to_page, count(*) AS transition_count,
        count(DISTINCT session_id) AS session_count,
        count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
    FROM paths WHERE next_page IS NOT NULL GROUP BY page_id, next_page
""")

PAGE_ENGAGEMENT = build_query("""
    SELECT page_id, count(*) AS view_count, count(*) FILTER (place = 1) AS entry_count,
        count(*) FILTER (next_t IS NULL) AS exit_count,
        count(*) FILTER (place = 1 AND next_t IS NULL) AS bounce_count,
        avg(date_diff('second', t, next_t)) AS avg_dwell_seconds
    FROM paths GROUP BY page_id
""")

TOP_PAGE_PATHS = build_query(
    """
    SELECT CAST(row_number() OVER (
        ORDER BY session_count DESC, occurrences DESC, page_1, page_2, page_3, page_4) AS INT)
        AS path_rank, *
    FROM (SELECT page_1, page_2, page_3, page_4, count(DISTINCT session_id) AS session_count,
              count(*) AS occurrences
          FROM runs WHERE page_4 IS NOT NULL GROUP BY 1, 2, 3, 4)
    QUALIFY path_rank <= 100
    """,
    runs="""
    SELECT session_id, page_id AS page_1, lead(page_id, 1) OVER path AS page_2,
        lead(page_id, 2) OVER path AS page_3, lead(page_id, 3) OVER path AS page_4
    FROM paths WHERE next_page IS DISTINCT FROM page_id
    WINDOW path AS (PARTITION BY session_id ORDER BY place)
    """,
)

FREQUENT_PAGE_SEQUENCES = build_query(
    """
    SELECT pages AS page_sequence, page_count, count(*) AS session_count,
        count(*) / (SELECT sessions FROM total) AS support
    FROM found WHERE page_count > 1 GROUP BY 1, 2
    """,
    total="""
    SELECT count(DISTINCT session_id) AS sessions, greatest(3, (sessions + 49) // 50) AS needed
    FROM paths
    """,
    found="""
    SELECT DISTINCT session_id, CAST(NULL AS VARCHAR) AS pages, 0 AS page_count,
        CAST(0 AS BIGINT) AS reached
    FROM paths
    UNION ALL
    SELECT session_id, concat_ws(',', pages, page_id), page_count + 1, min(place)
    FROM found JOIN paths USING (session_id) WHERE place > reached AND page_count < 4
    GROUP BY session_id, pages, page_id, page_count
    QUALIFY count(*) OVER (PARTITION BY pages, page_id) >= (SELECT needed FROM total)
    """,
)

PAGE_DEPTHS = build_query(
    """
    SELECT p.page_id, (SELECT page_id FROM entry) AS entry_page, d.depth,
        (SELECT min(l.page_id) FROM links l JOIN depths above USING (page_id)
         WHERE l.next_page = p.page_id AND above.depth = d.depth - 1) AS via_page
    FROM (SELECT DISTINCT page_id FROM paths) p LEFT JOIN depths d USING (page_id)
    """,
    entry="SELECT page_id FROM paths WHERE place = 1 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
    links="SELECT DISTINCT page_id, next_page FROM paths WHERE next_page IS NOT NULL",
    levels="""
    SELECT 0 AS depth, [page_id] AS pages, [page_id] AS seen FROM entry
    UNION ALL
    SELECT depth + 1, list(DISTINCT next_page), seen || list(DISTINCT next_page)
    FROM levels JOIN links ON list_contains(pages, page_id) AND NOT list_contains(seen, next_page)
    GROUP BY depth, seen
    """,
    depths="SELECT depth, unnest(pages) AS page_id FROM levels",
)

"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.keyword_reports`."""

from shoptrail.plans.common_sql import build_query

KEYWORD_PERFORMANCE = build_query(
    """
    SELECT keyword AS search_keyword, search_count, session_count,
        CAST(coalesce(sum(clicks), 0) AS BIGINT) AS click_count,
        first(category_id ORDER BY clicks DESC, category_id) AS top_category_id
    FROM searched LEFT JOIN credited USING (keyword) GROUP BY 1, 2, 3
    """,
    timed="SELECT * FROM actions WHERE sid IS NOT NULL AND t IS NOT NULL",
    searched="""
    SELECT keyword, count(*) AS search_count, count(DISTINCT sid) AS session_count
    FROM timed WHERE keyword IS NOT NULL GROUP BY 1
    """,
    credited="""
    SELECT s.keyword, click_category_id AS category_id, count(*) AS clicks
    FROM timed c ASOF JOIN (
        SELECT sid, t, min(keyword) AS keyword FROM timed WHERE keyword IS NOT NULL GROUP BY 1, 2
    ) s ON c.sid = s.sid AND c.t >= s.t
    WHERE click_category_id IS NOT NULL GROUP BY 1, 2
    """,
)

PAYMENT_ATTRIBUTION = build_query(
    """
    SELECT keyword AS search_keyword, count(*) AS touched_payments,
        count(*) FILTER (from_start = 1) AS first_touch,
        count(*) FILTER (from_end = 1) AS last_touch, sum(1 / keywords) AS shared_credit
    FROM touches GROUP BY keyword
    """,
    payments="SELECT DISTINCT user_id, t AS paid FROM actions WHERE pay_category_ids IS NOT NULL",
    touches="""
    SELECT keyword, count(*) OVER payment AS keywords,
        row_number() OVER (payment ORDER BY min(t), keyword) AS from_start,
        row_number() OVER (payment ORDER BY max(t) DESC, keyword) AS from_end
    FROM payments JOIN actions USING (user_id)
    WHERE keyword IS NOT NULL AND t BETWEEN paid - INTERVAL 604800 SECOND AND paid
    GROUP BY user_id, paid, keyword WINDOW payment AS (PARTITION BY user_id, paid)
    """,
)

KEYWORD_CORRECTIONS = build_query(
    """
    SELECT search_keyword, search_count, plain_form, form_count, suggestion, suggestion_count
    FROM spellings JOIN forms USING (plain_form) LEFT JOIN better USING (plain_form)
    """,
    spellings=r"""
    SELECT keyword AS search_keyword, count(*) AS search_count,
        trim(regexp_replace(
            translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\t-\r \x{3000}]+', ' ', 'g'), ' ') AS plain_form
    FROM actions WHERE keyword IS NOT NULL GROUP BY keyword
    """,
    forms="""
    SELECT plain_form, CAST(sum(search_count) AS BIGINT) AS form_count FROM spellings GROUP BY 1
    """,
    shortened="""
    SELECT *, left(plain_form, place - 1) || substring(plain_form, place + 1) AS rest
    FROM (SELECT plain_form, unnest(range(1, length(plain_form) + 1)) AS place FROM forms)
    """,
    neighbours="""
    SELECT plain_form, rest AS suggestion FROM shortened WHERE rest <> ''
    UNION ALL SELECT rest, plain_form FROM shortened WHERE rest <> ''
    UNION ALL SELECT a.plain_form, b.plain_form
        FROM shortened a JOIN shortened b USING (place, rest)
    """,
    better="""
    SELECT n.plain_form, suggestion, other.form_count AS suggestion_count
    FROM neighbours n JOIN forms own USING (plain_form)
    JOIN forms other ON other.plain_form = suggestion AND other.form_count > own.form_count
    QUALIFY row_number() OVER (
        PARTITION BY n.plain_form ORDER BY other.form_count DESC, suggestion) = 1
    """,
)

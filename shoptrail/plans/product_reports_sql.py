"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.product_reports`."""

from shoptrail.plans.common_sql import build_query

_CATALOGUE = """
    SELECT product_id, product_name,
        CASE WHEN json_type(info, '$.product_status') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(info, '$.product_status') AS INT)
        END AS product_status
    FROM (SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info END AS info
          FROM product_info)
"""

CITY_TOP_PRODUCTS = build_query(
    """
    SELECT city_id,
        CAST(row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, product_id) AS INT)
            AS product_rank,
        product_id, product_name, product_status, count(*) AS click_count
    FROM actions JOIN catalogue ON product_id = click_product_id
    WHERE city_id IS NOT NULL GROUP BY city_id, product_id, product_name, product_status
    QUALIFY product_rank <= 3
    """,
    catalogue=_CATALOGUE,
)

PRODUCT_PERFORMANCE = build_query(
    """
    SELECT product_id, bool_or(kind = 'listed') AS in_catalogue,
        max(product_status) AS product_status,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count, count(DISTINCT buyer) AS buyer_count
    FROM (SELECT product_id, product_status, 'listed' AS kind, NULL AS buyer FROM catalogue
          UNION ALL SELECT click_product_id, NULL, 'click', NULL FROM actions
          UNION ALL SELECT product_id, NULL, 'order', NULL FROM ordered_products
          UNION ALL SELECT product_id, NULL, 'pay', user_id FROM paid_products)
    WHERE product_id IS NOT NULL GROUP BY product_id
    """,
    catalogue=_CATALOGUE,
)

ALSO_CLICKED = build_query(
    """
    SELECT a.product_id,
        CAST(row_number() OVER (
            PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INT) AS other_rank,
        b.product_id AS other_product_id, count(*) AS shared_sessions,
        count(*) / a.reach AS confidence
    FROM clicks a JOIN clicks b USING (sid) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.reach HAVING count(*) >= 2 QUALIFY other_rank <= 10
    """,
    clicks="""
    SELECT sid, click_product_id AS product_id,
        count(*) OVER (PARTITION BY click_product_id) AS reach
    FROM actions WHERE sid IS NOT NULL AND click_product_id IS NOT NULL GROUP BY 1, 2
    """,
)


def order_lines_sql(window_seconds: int) -> str:
    """Return SQL that matches each order line to its first payment within ``window_seconds``."""
    return f"""
        SELECT o.user_id, o.t AS order_time, o.product_id, min(p.t) AS pay_time,
            date_diff('second', o.t, min(p.t)) AS seconds_to_pay
        FROM ordered_products o LEFT JOIN paid_products p
            ON p.user_id = o.user_id AND p.product_id = o.product_id
            AND p.t BETWEEN o.t AND o.t + INTERVAL {window_seconds} SECOND
        WHERE o.user_id IS NOT NULL AND o.t IS NOT NULL GROUP BY o.user_id, o.t, o.product_id
    """


ORDER_PAYMENTS = build_query(order_lines_sql(86_400))

FREQUENT_ORDER_SETS = build_query(
    """
    SELECT array_to_string(items, ',') AS product_set, CAST(len(items) AS INT) AS set_size,
        len(holders) AS basket_count, len(holders) / (SELECT baskets FROM total) AS support
    FROM sets WHERE len(items) > 1
    """,
    total="""
    SELECT count(DISTINCT sid) AS baskets, greatest(3, (baskets + 9999) // 10000) AS needed
    FROM ordered_products
    """,
    singles="""
    SELECT product_id, list(DISTINCT sid) AS holders FROM ordered_products WHERE sid IS NOT NULL
    GROUP BY product_id HAVING count(DISTINCT sid) >= (SELECT needed FROM total)
    """,
    sets="""
    SELECT [product_id] AS items, holders FROM singles
    UNION ALL
    SELECT list_append(items, product_id), list(sid)
    FROM (SELECT items, unnest(holders) AS sid FROM sets WHERE len(items) < 4)
    JOIN (SELECT product_id, unnest(holders) AS sid FROM singles) USING (sid)
    WHERE product_id > items[-1]
    GROUP BY items, product_id HAVING count(*) >= (SELECT needed FROM total)
    """,
)

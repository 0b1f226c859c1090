"""DuckDB SQL equivalents of the jobs in :mod:`shoptrail.plans.ingest`."""

from pyspark.sql.types import StringType

from shoptrail.plans.common_sql import ids, build_query
from shoptrail.sources import schemas


def _column_profile_sql(table: str, position: int, column: str, is_string: bool) -> str:
    empty_count = f"count(*) FILTER ({column} = '')"
    max_length = f"max(length({column}))"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
            count(*) AS row_count, count(*) - count({column}) AS null_count,
            count(DISTINCT {column}) AS distinct_count,
            CAST({empty_count if is_string else "NULL"} AS BIGINT) AS empty_count,
            CAST({max_length if is_string else "NULL"} AS INT) AS max_length
        FROM {table}
    """


COLUMN_PROFILES = "UNION ALL".join(
    _column_profile_sql(table, position, column.name, column.dataType == StringType())
    for table in ("user_visit_action", "user_info", "product_info")
    for position, column in enumerate(schemas.BY_TABLE[table], 1)
)

TYPED_ACTIONS = build_query(f"""
    SELECT action_date, user_id, session_id, page_id, t AS action_time, keyword AS search_keyword,
        click_category_id, click_product_id,
        {", ".join(f"{ids(name)} AS {name}" for name in schemas.ID_LIST_COLUMNS)}, city_id
    FROM actions
""")

_HAS_INVALID_ID_LIST = " OR ".join(
    f"len({ids(name)}) < len(string_split({name}, ','))"
    for name in schemas.ID_LIST_COLUMNS
)

DAILY_DEFECTS = build_query(f"""
    SELECT action_date, count(*) AS row_count,
        count(*) FILTER (sid IS NULL) AS no_session,
        count(*) FILTER (a.user_id IS NULL) AS no_user,
        count(a.user_id) - count(u.user_id) AS unknown_user,
        count(click_product_id) - count(product_id) AS unknown_product,
        count(*) FILTER (page_id IS NULL) AS no_page,
        count(*) FILTER (t IS NULL) AS bad_time,
        count(*) FILTER (CAST(t AS DATE) < action_date) AS late,
        count(*) FILTER ({_HAS_INVALID_ID_LIST}) AS bad_list,
        count(*) - count(DISTINCT a) AS extra_copies
    FROM actions a
    LEFT JOIN user_info u ON u.user_id = a.user_id
    LEFT JOIN product_info ON product_id = click_product_id
    GROUP BY action_date
""")

DEDUPLICATED_ACTIONS = """
    SELECT min(date) AS date, * EXCLUDE (date), count(*) AS copies
    FROM user_visit_action GROUP BY ALL
"""

_FIELDS = ", ".join(
    rf"CASE WHEN status = 'accepted' THEN try_cast(nullif(fields[{position}], '\N')"
    f" AS {column.dataType.simpleString()}) END AS {column.name}"
    for position, column in enumerate(schemas.LOG, 1)
)

PARSED_FEED = rf"""
    SELECT message_id,
        CASE WHEN fields IS NULL OR len(fields) <> 13 THEN 'bad_fields'
             WHEN list_bool_and(list_transform(list_select(fields, [2, 4, 7, 8, 13]),
                 lambda number: regexp_full_match(number, '\\N|\d{{1,18}}'))) THEN 'accepted'
             ELSE 'bad_number' END AS status,
        {_FIELDS}
    FROM (SELECT DISTINCT message_id, string_split(payload, chr(9)) AS fields FROM action_feed)
"""

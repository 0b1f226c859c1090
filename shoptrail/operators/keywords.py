"""Attribution of clicks and payments to search keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
    expr,
    greatest,
    lag,
    last,
)

from shoptrail.functions.clock import WEEK, time_bucket
from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.ordering import with_time_slice, with_running_aggregates
from shoptrail.sources.scratch import materialize, self_contained

_OPENS, _PAYS, _CLOSES = 0, 1, 2


def compute_keyword_metrics(actions: DataFrame) -> DataFrame:
    """Compute search, session and attributed click counts, and the top category, per keyword.

    A click is attributed to the latest search in its session at or before the click. Ties within
    the same second go to the keyword that sorts first.
    """
    search_session_id = expr("if(category IS NULL, session_id, NULL) AS searcher")
    event_counts = (
        drop_nulls(_attribute_clicks(actions), "keyword")
        .groupBy("keyword", "category", search_session_id)
        .agg(*sums("count"))
    )
    return event_counts.groupBy(col("keyword").alias("search_keyword")).agg(
        expr("sum(if(category IS NULL, count, 0)) AS search_count"),
        expr("count(searcher) AS session_count"),
        expr("sum(if(category IS NULL, 0, count)) AS click_count"),
        expr(
            "min(if(category IS NULL, NULL, struct(-count, category))).category"
        ).alias("top_category_id"),
    )


def _attribute_clicks(actions: DataFrame) -> DataFrame:
    """Return search and click counts by ``keyword``. Search rows have a null ``category``.

    Only clicks that precede a slice's first search are matched against earlier slices, each of
    which is represented by its last search.
    """
    slice_keys = ["session_id", "slice"]
    unpivot_sql = (
        "stack(2, search_keyword, NULL, NULL, click_category_id) AS (keyword, category)"
    )
    searches_and_clicks = actions.filter(
        "search_keyword IS NOT NULL OR click_category_id IS NOT NULL"
    )
    events = (
        drop_nulls(searches_and_clicks, "session_id", "ts")
        .selectExpr("session_id", "ts", unpivot_sql, "1L AS count")
        .filter("keyword IS NOT NULL OR category IS NOT NULL")
    )
    last_keyword = last("keyword", ignorenulls=True)
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        "ts", desc_nulls_last("keyword")
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributed = (
        with_time_slice(events, ["count"])
        .withColumns(
            {
                "keyword": last_keyword.over(slice_window),
                "closing": last_keyword.over(full_slice_window),
            }
        )
        .groupBy(*slice_keys, "keyword", "category", "closing")
        .agg(*sums("count"))
    )
    is_boundary = expr("keyword IS NULL OR (category IS NULL AND keyword = closing)")
    cross_slice_window = Window.partitionBy("session_id").orderBy(
        "slice", asc_nulls_first("keyword")
    )
    boundary_rows = attributed.filter(is_boundary).withColumn(
        "keyword", last_keyword.over(cross_slice_window)
    )
    return attributed.filter(~is_boundary).unionByName(boundary_rows)


@self_contained
def attribution(actions: DataFrame, within: int = WEEK) -> DataFrame:
    """Attribute each payment to the keywords its user searched in the prior ``within`` seconds.

    Joining payments to searches would be quadratic for a very active user. Instead, a sweep line
    runs over each user's timeline, where a keyword is active from its search until it expires.
    The number of active keywords at a payment is a running count, and the payments and credit
    that a keyword accrues while active are differences of running sums.
    """
    user_keys, order_by = ["user_id"], ["ts", "kind"]
    timeline = with_time_slice(materialize(_build_timeline(actions, within)))
    forward_aggs = {
        "open": ("sum", "change"),
        "latest": (
            "min",
            f"if(kind = {_OPENS} AND change = 0, struct(-ts, keyword), NULL)",
        ),
    }
    # The next search to expire after a payment is that payment's first touch.
    backward_aggs = {
        "earliest": ("min", f"if(kind = {_CLOSES}, struct(ts, keyword), NULL)")
    }
    touch_events = materialize(
        with_running_aggregates(
            timeline, user_keys, order_by, forward_aggs, backward_aggs
        )
        .filter(f"change != 0 OR (kind = {_PAYS} AND open > 0)")
        .withColumns({name: col(f"{name}.keyword") for name in ("earliest", "latest")})
        .withColumn("pays", expr(f"int(kind = {_PAYS})"))
    )
    # Decimal sums are exact, so their differences don't lose precision on a long timeline.
    cumulative_aggs = {
        "payments": ("sum", "pays"),
        "credit": ("sum", "CAST(if(pays = 1, 1 / open, 0) AS decimal(20, 18))"),
    }
    credits_sql = """stack(3,
        keyword, -change * payments, 0, 0, CASE change WHEN 1 THEN -credit ELSE credit END,
        if(pays = 1, earliest, NULL), 0L, 1, 0, NULL,
        if(pays = 1, latest, NULL), 0L, 0, 1, NULL
    ) AS (search_keyword, touched_payments, first_touch, last_touch, credit)"""
    return (
        drop_nulls(
            with_running_aggregates(
                touch_events, user_keys, order_by, cumulative_aggs
            ).selectExpr(credits_sql),
            "search_keyword",
        )
        .groupBy("search_keyword")
        .agg(
            *sums("touched_payments", "first_touch", "last_touch"),
            expr("double(sum(credit)) AS shared_credit"),
        )
        .filter("touched_payments > 0")
    )


def _build_timeline(actions: DataFrame, within: int) -> DataFrame:
    """Build each user's timeline of payment, search and search expiry events.

    These events have a ``change`` of 0. Additional rows mark the start (1) and end (-1) of each
    interval in which a keyword is active. A keyword's intervals don't overlap, so the running sum
    of ``change`` counts distinct active keywords.
    """
    valid_actions = drop_nulls(actions, "user_id", "ts").withColumnRenamed(
        "search_keyword", "keyword"
    )
    column_aliases = "(ts, kind, keyword, change)"
    point_events = (
        valid_actions.filter("keyword IS NOT NULL OR pay_category_ids IS NOT NULL")
        .groupBy("user_id", "ts")
        .agg(
            F.min("keyword").alias("keyword"),
            count("pay_category_ids").alias("payments"),
        )
        .selectExpr(
            "user_id",
            f"""stack(3, ts, {_OPENS}, keyword, 0, ts + {within}, {_CLOSES}, keyword, 0,
                ts, if(payments > 0, {_PAYS}, NULL), NULL, 0) AS {column_aliases}""",
        )
        .filter(f"keyword IS NOT NULL OR kind = {_PAYS}")
    )
    previous_end = lag("closes").over(
        Window.partitionBy("user_id", "keyword").orderBy("period")
    )
    interval_events = (
        drop_nulls(valid_actions, "keyword")
        .groupBy("user_id", "keyword", time_bucket("ts", within).alias("period"))
        .agg(expr("min(ts) AS opens"), expr(f"max(ts) + {within} AS closes"))
        .withColumn("opens", greatest("opens", previous_end + 1))
        .selectExpr(
            "user_id",
            f"stack(2, opens, {_OPENS}, keyword, 1, closes, {_CLOSES}, keyword, -1) AS {column_aliases}",
        )
    )
    return point_events.unionByName(interval_events)

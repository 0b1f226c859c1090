"""Category analytics: click, order and payment counts, rankings, and top sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_sub,
    desc,
    expr,
    lag,
    row_number,
    when,
)

from shoptrail.operators import sessions
from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.cooccurrence import get_session_items, count_cooccurrences
from shoptrail.operators.ordering import (
    with_time_slice,
    with_global_row_number,
    top_per_group,
)
from shoptrail.sources.scratch import self_contained

COUNTS = ("click_count", "order_count", "pay_count")
COUNTS_SCHEMA = (
    "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
)
TOP_CATEGORIES = 10
TOP_SESSIONS = 5


def explode_item_events(actions: DataFrame, of: str = "category") -> DataFrame:
    """Explode actions into one row per click, order or payment of a ``category`` or ``product``.

    Each row has the id as ``<of>_id`` and the event type one-hot encoded in ``COUNTS``, so a single
    aggregation gives all three counts, with zeros for event types that never occur.
    """
    clicked_ids_sql = f"if(click_{of}_id IS NULL, array(), array(click_{of}_id))"
    return (
        actions.selectExpr(
            "*",
            f"{clicked_ids_sql} AS clicked_ids",
            f"coalesce(order_{of}_ids, array()) AS ordered_ids",
            f"coalesce(pay_{of}_ids, array()) AS paid_ids",
        )
        .selectExpr(
            "*",
            "size(clicked_ids) AS orders_at",
            "orders_at + size(ordered_ids) AS payments_at",
        )
        .selectExpr(
            "*",
            f"posexplode(concat(clicked_ids, ordered_ids, paid_ids)) AS (at, {of}_id)",
        )
        .selectExpr(
            *actions.columns,
            f"{of}_id",
            "int(at < orders_at) AS click_count",
            "int(at >= orders_at AND at < payments_at) AS order_count",
            "int(at >= payments_at) AS pay_count",
        )
    )


def counts(actions: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate ``COUNTS`` per key and category. Duplicate ids within a list are all counted."""
    return (
        explode_item_events(actions).groupBy(*keys, "category_id").agg(*sums(*COUNTS))
    )


def ranking_order() -> list[Column]:
    """Return the sort order: clicks, orders and payments descending, then id to break ties."""
    return [*map(desc, COUNTS), asc("category_id")]


def rank_categories(category_counts: DataFrame) -> DataFrame:
    """Add a global ``category_rank`` to every category."""
    metric_cols = category_counts.drop("category_id").columns
    return with_global_row_number(
        category_counts, ranking_order(), "category_rank"
    ).selectExpr("category_id", "int(category_rank) AS category_rank", *metric_cols)


def top_categories(
    category_counts: DataFrame, keys: Sequence[str], limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``limit`` categories per key, with their ``category_rank``."""
    return top_per_group(
        category_counts, keys, ranking_order(), limit, "category_rank"
    ).select(*keys, "category_rank", "category_id", *COUNTS)


def count_session_clicks(actions: DataFrame) -> DataFrame:
    """Compute ``click_count`` per session and clicked category."""
    return (
        drop_nulls(actions, "session_id", "click_category_id")
        .groupBy("session_id", col("click_category_id").alias("category_id"))
        .agg(count("*").alias("click_count"))
    )


def top_sessions(
    clicks: DataFrame, keys: Sequence[str] = (), limit: int = TOP_SESSIONS
) -> DataFrame:
    """Return the top sessions by clicks per key and category; ties go to the lower session id."""
    group_keys = [*keys, "category_id"]
    order_by = [desc("click_count"), "session_id"]
    return top_per_group(clicks, group_keys, order_by, limit, "session_rank").select(
        *group_keys, "session_rank", "session_id", "click_count"
    )


def top_sessions_with_click_share(
    actions: DataFrame, limit: int = TOP_SESSIONS
) -> DataFrame:
    """Return the :func:`top_sessions` of each category, with their share of its clicks."""
    clicks = count_session_clicks(actions)
    totals = clicks.groupBy("category_id").agg(F.sum("click_count").alias("all_clicks"))
    return (
        top_sessions(clicks, limit=limit)
        .join(totals, "category_id")
        .withColumn("click_share", expr("click_count / all_clicks"))
        .drop("all_clicks")
    )


def rank_excluding_sessions(actions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Run :func:`rank_categories` without ``excluded`` sessions, adding overall rank and clicks."""
    category_counts = (
        counts(actions, ["session_id"])
        .join(
            excluded.selectExpr("session_id", "true AS excluded"), "session_id", "left"
        )
        .groupBy("category_id")
        .agg(
            *sums(*COUNTS),
            *(expr(f"sum(if(excluded, 0, {c})) AS kept_{c}") for c in COUNTS),
        )
    )
    filtered_counts = with_global_row_number(
        category_counts, ranking_order(), "overall_rank"
    ).selectExpr(
        "category_id",
        *(f"kept_{name} AS {name}" for name in COUNTS),
        "int(overall_rank) AS overall_rank",
        "click_count AS overall_clicks",
    )
    return rank_categories(filtered_counts)


def top_categories_by_day(actions: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return each day's top categories, with their rank in the previous day's full ranking."""
    rank_window = Window.partitionBy("action_date").orderBy(*ranking_order())
    lag_window = Window.partitionBy("category_id").orderBy("action_date")
    has_previous_day = lag("action_date").over(lag_window) == date_sub("action_date", 1)
    return (
        counts(drop_nulls(actions, "action_date"), ["action_date"])
        .withColumn("category_rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            when(has_previous_day, lag("category_rank").over(lag_window)),
        )
        .filter(f"category_rank <= {limit}")
        .select("action_date", "category_rank", "category_id", *COUNTS, "previous_rank")
    )


def top_categories_by_segment(
    actions: DataFrame, users: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories per profession, city and sex of the session's user."""
    session_users = sessions.join_user_attributes(sessions.summarize(actions), users)
    enriched_counts = counts(drop_nulls(actions, "session_id"), ["session_id"]).join(
        session_users, "session_id"
    )
    segment_counts = sessions.aggregate_by_segment(
        enriched_counts, ["category_id"], COUNTS
    )
    return top_categories(segment_counts, ["attribute", "attribute_value"], limit)


def compute_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions at each stage of the sequential click-order-pay funnel, per category.

    The first order after a session's first click is either the first order in its time slice or
    the first order after a click in that slice, so only those two orders are kept per slice.
    """
    keys = ["session_id", "category_id"]
    events = explode_item_events(drop_nulls(actions, "session_id", "ts")).selectExpr(
        *keys,
        "ts",
        "if(click_count > 0, ts, NULL) AS clicked",
        "order_count",
        "pay_count",
    )
    slices = (
        with_time_slice(events, ["order_count", "pay_count"])
        .withColumn(
            "clicked", F.min("clicked").over(Window.partitionBy(*keys, "slice"))
        )
        .groupBy(*keys, "slice")
        .agg(
            expr("min(clicked) AS clicked"),
            expr("min(ts) FILTER (WHERE order_count > 0) AS first_order"),
            expr(
                "min(ts) FILTER (WHERE order_count > 0 AND ts >= clicked) AS next_order"
            ),
            expr("max(ts) FILTER (WHERE pay_count > 0) AS paid"),
        )
    )
    session_funnels = (
        slices.withColumn("clicked", F.min("clicked").over(Window.partitionBy(*keys)))
        .filter("clicked IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("min(if(first_order >= clicked, first_order, next_order)) AS ordered"),
            expr("max(paid) AS paid"),
        )
    )
    return (
        session_funnels.groupBy("category_id")
        .agg(
            expr("count(*) AS clicked_sessions"),
            expr("count(ordered) AS ordered_sessions"),
            expr("count_if(paid >= ordered) AS paid_sessions"),
        )
        .selectExpr(
            "*",
            "ordered_sessions / clicked_sessions AS order_rate",
            "try_divide(paid_sessions, ordered_sessions) AS pay_rate",
        )
    )


@self_contained
def affinity(actions: DataFrame) -> DataFrame:
    """Compute the lift of each pair of categories clicked in the same session."""
    session_items = get_session_items(actions, "click_category_id")
    total_sessions = session_items.select("group").distinct().count()
    support_counts = session_items.groupBy("item").count()
    return (
        count_cooccurrences(session_items)
        .filter("item < other")
        .selectExpr(
            "item AS category_a", "other AS category_b", "shared AS shared_sessions"
        )
        .join(support_counts.toDF("category_a", "sessions_a"), "category_a")
        .join(support_counts.toDF("category_b", "sessions_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "sessions_a",
            "sessions_b",
            "shared_sessions",
            f"double(shared_sessions) * {total_sessions} / (double(sessions_a) * sessions_b)"
            " AS lift",
        )
    )

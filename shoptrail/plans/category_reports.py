"""Category reports over the full action log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import categories
from shoptrail.plans.inputs import read_actions
from shoptrail.plans.session_reports import (
    RAPID_FIRE_ACTIONS_PER_MINUTE,
    rapid_fire_sessions,
)
from shoptrail.sources.tables import read_users


def explode_category_ids(spark: SparkSession, source: str) -> DataFrame:
    """Explode actions into one row per category click, order or payment."""
    event_type = "CASE 1 WHEN click_count THEN 'click' WHEN order_count THEN 'order' ELSE 'pay' END"
    return categories.explode_item_events(read_actions(spark, source)).selectExpr(
        "session_id", "user_id", "action_time", f"{event_type} AS kind", "category_id"
    )


def category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank every category by clicks, then orders, then payments."""
    return categories.rank_categories(categories.counts(read_actions(spark, source)))


def robot_free_category_ranking(
    spark: SparkSession, source: str, per_minute: int = RAPID_FIRE_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Rank categories excluding rapid-fire (suspected bot) sessions, to show their impact."""
    bot_sessions = rapid_fire_sessions(spark, source, per_minute)
    return categories.rank_excluding_sessions(read_actions(spark, source), bot_sessions)


def session_category_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per session and category."""
    return categories.count_session_clicks(read_actions(spark, source))


def category_leading_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Find each category's top five sessions by clicks, with their share of its clicks."""
    return categories.top_sessions_with_click_share(read_actions(spark, source))


def daily_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Find the top ten categories per day, with their rank on the previous day."""
    return categories.top_categories_by_day(read_actions(spark, source))


def segment_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Find the top ten categories for each profession, city and sex segment in one run."""
    return categories.top_categories_by_segment(
        read_actions(spark, source), read_users(spark, source)
    )


def category_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute each category's session conversion funnel from click to order to payment."""
    return categories.compute_funnel(read_actions(spark, source))


def category_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-occurrence counts and lift for category pairs clicked in the same session."""
    return categories.affinity(read_actions(spark, source))

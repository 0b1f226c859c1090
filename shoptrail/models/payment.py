"""Predict whether a session will make a payment from its first minute of activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shoptrail.functions.clock import DAY, MINUTE
from shoptrail.models.training import (
    find_holdout_cutoff,
    fit_classifier,
    save_version,
    with_probability,
)
from shoptrail.operators.actions import drop_nulls, action_type_counts
from shoptrail.operators.skew import salted_left_join, look_up
from shoptrail.sources.scratch import materialize

FEATURES = {
    "log_actions": "ln(opening_actions)",
    "log_seconds": "log1p(seconds)",
    "log_searches": "log1p(search_actions)",
    "log_clicks": "log1p(click_actions)",
    "search_share": "search_actions / opening_actions",
    "click_share": "click_actions / opening_actions",
    "has_ordered": "order_actions > 0",
    "signed_in": "user_id IS NOT NULL",
    "first_page": "string(first_view.page_id)",
    "last_page": "string(last_view.page_id)",
    "age_decade": "string(age div 10)",
    "professional": "professional",
    "sex": "sex",
}


def openings(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build ``FEATURES`` from each session's first minute, labelled by whether it ``paid`` later.

    Sessions that pay within the first minute are excluded because their outcome is already known.
    """
    valid_actions = drop_nulls(actions, "session_id", "ts")
    session_times = materialize(
        valid_actions.groupBy("session_id").agg(
            F.expr("min(ts) AS start_ts"),
            F.expr("min(if(pay_category_ids IS NULL, NULL, ts)) AS paid_ts"),
        )
    )
    eligible_sessions = session_times.filter(
        f"paid_ts IS NULL OR paid_ts >= start_ts + {MINUTE}"
    )
    first_minute_stats = (
        look_up(
            valid_actions, eligible_sessions, "session_id", ["ts", spark_partition_id()]
        )
        .filter(f"ts < start_ts + {MINUTE}")
        .groupBy("session_id", "start_ts", F.expr("paid_ts IS NOT NULL AS paid"))
        .agg(
            F.expr("count(*) AS opening_actions"),
            *action_type_counts("search", "click", "order"),
            F.expr("max(ts - start_ts) AS seconds"),
            F.expr("min(user_id) AS user_id"),
            F.expr("min(struct(ts, page_id)) AS first_view"),
            F.expr("max(struct(ts, page_id)) AS last_view"),
        )
    )
    return salted_left_join(
        first_minute_stats, users, "user_id", ["session_id"]
    ).selectExpr(
        "session_id",
        "start_ts",
        "opening_actions",
        "paid",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def predict_payments(
    actions: DataFrame, users: DataFrame, model_path: str
) -> DataFrame:
    """Train on sessions before the holdout week, save the model, and score the holdout."""
    actions, cutoff = find_holdout_cutoff(actions)
    sessions = materialize(openings(actions, users))
    is_holdout = col("start_ts") >= cutoff * DAY
    model = fit_classifier(sessions.filter(~is_holdout), list(FEATURES), "paid")
    save_version(actions.sparkSession, model, model_path)
    return with_probability(
        model, sessions.filter(is_holdout), "pay_probability"
    ).select("session_id", "opening_actions", "paid", "pay_probability")

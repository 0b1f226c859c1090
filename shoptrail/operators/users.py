"""User metrics: activity profiles, retention, active users and time to first payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    product,
)

from shoptrail.operators.actions import (
    ACTION_TYPES,
    drop_nulls,
    action_type_counts,
    sums,
)


def build_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's session and action counts, active days and most-clicked category."""
    count_cols = [
        "action_count",
        *(f"{action_type}_actions" for action_type in ACTION_TYPES),
    ]
    user_actions = drop_nulls(actions, "user_id")
    daily_stats = user_actions.groupBy(
        "user_id", expr("CAST(action_time AS date) AS day")
    ).agg(
        count("*").alias("action_count"),
        *action_type_counts(),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )
    sessions = user_actions.select("user_id", "session_id").distinct()
    clicks = (
        drop_nulls(user_actions, "click_category_id")
        .groupBy("user_id", "click_category_id")
        .count()
        .selectExpr("user_id", "struct(-count, click_category_id AS id) AS liking")
    )
    activity = (
        daily_stats.unionByName(sessions, allowMissingColumns=True)
        .unionByName(clicks, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("session_id").alias("session_count"),
            *sums(*count_cols),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count("day").alias("active_days"),
            F.min("liking")["id"].alias("favourite_category_id"),
        )
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0, ["session_count", *count_cols, "active_days"])
    )


def get_active_days(actions: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, action_date)`` pairs where neither value is null."""
    return (
        drop_nulls(actions, "user_id", "action_date")
        .select("user_id", "action_date")
        .distinct()
    )


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active date."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        get_active_days(actions)
        .withColumn(
            "cohort_date", F.min("action_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", datediff("action_date", "cohort_date").alias("days_after")
        )
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_date",
            "days_after",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", expr("active_users / cohort_size"))
    )


def count_rolling_active_users(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each active day, count new users and exact distinct users in each trailing window.

    Each active day is forward-filled until the user's next one, up to the largest window. A user
    then appears at most once per day, so distinct counts reduce to sums.
    """
    user_window = Window.partitionBy("user_id").orderBy("action_date")
    days_to_next = datediff(lead("action_date").over(user_window), "action_date")
    return (
        get_active_days(actions)
        .select(
            "action_date",
            lag("action_date").over(user_window).isNull().alias("is_new"),
            least(days_to_next, lit(max(window_days))).alias("covers"),
        )
        .groupBy("action_date", "is_new", "covers")
        .count()
        .selectExpr("*", "explode(sequence(0, covers - 1)) AS age")
        .groupBy(expr("date_add(action_date, age) AS action_date"))
        .agg(
            expr("min(age) AS idle"),
            expr("sum(if(is_new AND age = 0, count, 0)) AS new_users"),
            *(
                expr(f"sum(if(age < {days}, count, 0)) AS users_{days}d")
                for days in window_days
            ),
        )
        .filter("idle = 0")
        .drop("idle")
    )


def compute_time_to_first_payment(actions: DataFrame) -> DataFrame:
    """Estimate the cumulative share of users who have paid, by days since their first visit.

    Users who haven't paid are right-censored at the log's last date (Kaplan and Meier, 1958).
    Users are pre-aggregated by first visit date and first payment date, so the size of the
    unpartitioned windows depends on the number of dates rather than the number of users.
    """
    last_day = F.max("seen").over(Window.partitionBy())
    at_risk = F.sum(expr("first_payers + unpaid_users")).over(
        Window.orderBy(desc("wait_days"))
    )
    survival = product(expr("1 - first_payers / waiting_users")).over(
        Window.orderBy("wait_days")
    )
    return (
        drop_nulls(actions, "user_id", "action_date")
        .groupBy("user_id")
        .agg(
            expr("min(action_date) AS came"),
            expr(
                "min(action_date) FILTER (WHERE pay_category_ids IS NOT NULL) AS paid"
            ),
            expr("max(action_date) AS seen"),
        )
        .groupBy("came", "paid")
        .agg(count("*").alias("users"), F.max("seen").alias("seen"))
        .withColumn("wait_days", datediff(coalesce("paid", last_day), "came"))
        .groupBy("wait_days")
        .agg(
            expr("sum(nvl2(paid, users, 0)) AS first_payers"),
            expr("sum(nvl2(paid, 0, users)) AS unpaid_users"),
        )
        .select(
            "wait_days", at_risk.alias("waiting_users"), "first_payers", "unpaid_users"
        )
        .withColumn("paid_share", 1 - survival)
    )
